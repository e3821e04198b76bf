"""Job that writes the master records and the listing-to-master mapping."""

from pyspark.sql import DataFrame

from hoplake.plans.masters import (
    assign_business_ids,
    get_latest_verdicts,
    build_master_records,
)
from hoplake.sources.layers import Layer


def store_master_records(
    reviews: DataFrame, silver: DataFrame, masters_path: str, mapping_path: str
) -> DataFrame:
    """Overwrite the master and mapping tables, and return the persisted master records."""
    verdicts = get_latest_verdicts(reviews, silver)
    id_mapping = _write_and_reload(assign_business_ids(verdicts, silver), mapping_path)
    return _write_and_reload(
        build_master_records(id_mapping, verdicts, silver), masters_path
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    layer = Layer(df.sparkSession, path, df.schema)
    layer.write(df, rebalance=False)
    return layer.read()
