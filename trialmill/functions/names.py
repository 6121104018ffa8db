"""Escaping and normalising column names from CSV headers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``'Study Type'`` to ``'study_type'``."""
    return "_".join(re.findall(r"[^\W_]+", name.lower()))


def normalize_header(field: str) -> str:
    """Trim and lowercase a header field, replacing each inner space with an underscore."""
    return field.strip(" ").lower().replace(" ", "_")
