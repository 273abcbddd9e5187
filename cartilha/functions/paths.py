"""Column expressions for relative, `/`-separated object paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.model import FEEDS


def base_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def parent_name(path: Column | str) -> Column:
    """Return the parent folder's name, or an empty string if there is none."""
    return F.coalesce(F.try_element_at(F.split(path, "/"), F.lit(-2)), F.lit(""))


def infer_feed(path: Column) -> Column:
    """Return the first feed whose name occurs anywhere in the path, or null if none matches."""
    return F.coalesce(*[F.when(path.contains(feed.name), feed.name) for feed in FEEDS])
