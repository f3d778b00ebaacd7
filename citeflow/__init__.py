"""Spark pipeline that ingests a mirrored biomedical citation XML feed into tables, refreshes and analyses them."""

__version__ = "0.1.0"
