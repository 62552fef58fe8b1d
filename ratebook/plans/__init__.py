"""The book's queries and jobs as DataFrame transformations over a ``Book``."""
