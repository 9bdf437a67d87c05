"""Publishing the marts as named SQL views over the core listen table.

Views live in their own namespace and select from the core table's folder
directly, so every query re-lists the folder and sees the latest loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import COUNTED_SHARE

# The counted-stream predicate in SQL: strictly more than the share played,
# a NULL side or a zero length never counting.
_COUNTED = "coalesce(try_divide(CAST(listen_duration AS DOUBLE), CAST(song_duration AS DOUBLE)) > {t}, false)"

# The five marts as SQL over a core listen relation ``{core}``.
MART_VIEW_SQL = {
    "v_users": (
        "SELECT t_date, user_gender AS gender, user_type AS type, COUNT(DISTINCT username) AS amount "
        "FROM {core} GROUP BY t_date, user_gender, user_type"),
    "v_top_songs": (
        "SELECT t_date, song, COUNT(*) AS streams FROM {core} WHERE " + _COUNTED
        + " GROUP BY t_date, artist, song"),
    "v_top_artists": (
        "SELECT t_date, artist, COUNT(*) AS streams FROM {core} WHERE " + _COUNTED
        + " GROUP BY t_date, artist ORDER BY streams DESC, t_date ASC, artist ASC NULLS LAST LIMIT 10"),
    "v_state_activeness": (
        "SELECT t_date, concat('US-', state) AS state_code, COUNT(*) AS streams FROM {core} WHERE "
        + _COUNTED + " GROUP BY t_date, concat('US-', state)"),
    "v_streams_permutation": (
        "SELECT t_date, date_format(date_trunc('HOUR', event_ts), 'HH:mm:ss') AS t_time, COUNT(*) AS streams "
        "FROM {core} WHERE " + _COUNTED + " GROUP BY t_date, date_format(date_trunc('HOUR', event_ts), 'HH:mm:ss')"),
}


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def publish_views(spark: SparkSession, core_path: str, namespace: str, location: str,
                  threshold: float = COUNTED_SHARE) -> list[str]:
    """Create or replace the five mart views in ``namespace`` over the core folder.

    ``location`` is where the namespace keeps its own files. Returns the
    qualified view names.
    """
    ns = _quote(namespace)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{location}'")
    core = f"parquet.{_quote(core_path)}"
    names = []
    for view, sql in MART_VIEW_SQL.items():
        body = sql.format(core=core, t=repr(float(threshold)))
        spark.sql(f"CREATE OR REPLACE VIEW {ns}.{_quote(view)} AS {body}")
        names.append(f"{namespace}.{view}")
    return names


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: its name and the rows it returns now."""
    frames = [spark.table(n).agg(F.count("*").alias("rows"))
              .select(F.lit(n.split(".")[-1]).alias("view_name"), "rows") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
