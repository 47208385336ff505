"""Column helpers: lenient parsing, CSV and JSON tokenising, seeded draws."""

from pricelake.functions.coerce import add_timestamp, add_whole_number, fence
from pricelake.functions.seeded import seeded_int
from pricelake.functions.text import csv_fields, split_lines

__all__ = ["add_whole_number", "add_timestamp", "fence", "seeded_int", "csv_fields", "split_lines"]
