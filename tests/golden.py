"""An eight-row ledger with hand-worked answers.

All names, contact data and amounts are made up for the test.
"""

from kontor.schemas import RAW_COLUMNS

HEADER = [
    "substring", "client_name", "registration_date", "acc_currency_code",
    "balance_event_date", "available_balance_delta", "available_balance",
]
ROWS = [
    ["B-7", "Mira Holt", "2024-02-01", "EUR", "2024-03-02 09:00:00", "-50,25", "649,75"],
    ["A-1", "Jon Vale", "02/20/2024 08:00", "EUR", "03/01/2024 18:30", "-1.000,00", "200,00"],
    ["C-3", "Ada Quill", "2024-02-28", "EUR", "2024-02-29T12:00:00", "5,00", "10,00"],
    ["C-3", "Ada Quill", "2024-02-28", "EUR", "2024-02-29T12:00:00", "5,00", "10,00"],
    ["A-2", "Jon Vale", "2024-03-03", "USD", "29/02/2024 12:00", "10,00", "10,00"],
    ["A-1", "Jon Vale", "2024-02-20 08:00:00", "EUR", "2024-02-27 16:00:00", "-34,56", "1.200,00"],
    ["A-1", "Jon Vale", "2024-02-20 08:00:00", "EUR", "2024-02-27 10:00:00", "1.234,56", "1.234,56"],
    ["B-7", "Mira Holt", "2024-02-01", "EUR", "2024/02/27 10:00", "200,00", "700,00"],
]

CLIENT = {
    "Mira Holt": ["1980-05-01", "mira@example.test", "555-0101", "True", "Email", "Retail", "False"],
    "Jon Vale": ["1975-11-30", "jon@example.test", "555-0102", "true", "Phone", "Premium", "TRUE"],
    "Ada Quill": ["1990-01-15", "ada@example.test", "555-0103", "FALSE", "SMS", "Student", "false"],
}
ADDRESS = {
    "Mira Holt": ["1 Elm Row", "Quillby", "OR-11", "01234", "Estmark"],
    "Jon Vale": ["2 Oak Lane", "Zelmouth", "VH-01", "40651", "Taverne"],
    "Ada Quill": ["3 Ash Way", "Estmere", "LD", "94306", "Pellandor"],
}
SECOND_ADDRESS = ["9 Pine Court", "Zelmouth", "VH-01", "40652", "Taverne"]


def raw_rows():
    """(src_row, 19 business columns) in export order."""
    out = []
    for i, row in enumerate(ROWS, start=1):
        rec = dict(zip(HEADER, row))
        name = rec["client_name"]
        for k, v in zip(["birth_date", "email", "phone_number", "is_active", "preferred_contact_method",
                         "customer_segment", "marketing_opt_in"], CLIENT[name]):
            rec[k] = v
        addr = SECOND_ADDRESS if rec["substring"] == "A-2" else ADDRESS[name]
        for k, v in zip(["address", "city", "state_province", "zip_code", "country"], addr):
            rec[k] = v
        out.append([i] + [rec[c] for c in RAW_COLUMNS])
    return out


def raw_frame(spark):
    schema = "src_row bigint, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(raw_rows(), schema)
