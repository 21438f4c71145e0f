"""Telling the people behind an account holder's name apart.

The ledger knows clients by name only: namesakes share a client_id, and a name
written with an extra space has its own.  Here rows of one name belong to one
person as far as they share an account, a birth date, an e-mail address or a
phone number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.operators.components import connected_components
from kontor.session import materialize

#: Attributes that identify a person among holders of one name.
IDENTIFYING = ["account_id", "birth_date", "email", "phone_number"]


def resolve_clients(ledger: DataFrame) -> DataFrame:
    """src_row, client_id and person_id (the person's smallest src_row) of every ledger row.

    Rows are linked if their names are equal without outer spaces (no name
    equals only no name) and they share a non-null IDENTIFYING value; links
    carry over.  A row without any such value is a person of its own.

    Rows that agree in all of this are one node of the graph, and each value
    links its holders to the first of them, so a value on a third of the rows
    makes one link per distinct holder and never pairs.
    """
    name = F.trim("account_holder")
    known = F.coalesce(*[F.col(c).cast("string") for c in IDENTIFYING]).isNotNull()
    rows = ledger.select("src_row", "client_id", name.alias("name"), *IDENTIFYING, known.alias("known"))
    same = ["name", *IDENTIFYING]
    tuples = materialize(rows.where("known").groupBy(*same).agg(F.min("src_row").alias("node")), "identities")
    values = F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("value"))) for c in IDENTIFYING])
    held = tuples.select("node", "name", F.explode(F.array_compact(values)).alias("held")).select("node", "name", "held.*")
    first = held.groupBy("name", "kind", "value").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    met = (held["name"].eqNullSafe(first["name"])) & (held["kind"] == first["kind"]) & (held["value"] == first["value"])
    people = connected_components(held.join(first, met).select(F.col("node").alias("a"), F.col("first").alias("b")))
    named = tuples.join(people, "node", "left").select(*[F.col(c).alias(f"_{c}") for c in same], F.coalesce("component", "node").alias("person"))
    matched = F.col("known")
    for c in same:
        matched = matched & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(named, matched, "left").select("src_row", "client_id", F.coalesce("person", "src_row").alias("person_id"))
