"""Column-level functions: the text rules the migration applies."""

from migrawave.functions.text import concat_text, empty_as_null, label_if, map_codes, map_prefix, present

__all__ = ["concat_text", "empty_as_null", "label_if", "map_codes", "map_prefix", "present"]
