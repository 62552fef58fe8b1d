"""Declared input schemas, table loading and landing."""

from ratebook.sources.tables import Book, SCHEMAS, check_schema, load_book, read_table

__all__ = ["Book", "SCHEMAS", "check_schema", "load_book", "read_table"]
