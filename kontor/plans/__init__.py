"""Whole jobs: warehouse builds, loads into tables and databases, and the
named jobs that read a folder of input tables."""
