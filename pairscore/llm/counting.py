"""Top-k key frequencies for a corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.sources.scratch import Scratch


def collect_top_k(counts_df: DataFrame, key: str, k: int) -> pa.Table:
    """Sum ``uses`` by key and collect the top ``k`` totals in descending order, breaking ties by key.

    A plain top-k would send k rows from every partition to one task. To avoid that, a log-scale histogram of
    the totals (a few hundred bins at most) first finds a threshold below which no key can be in the top k.
    """
    with Scratch(counts_df.sparkSession, "totals") as scratch:
        totals_df = scratch.materialize(
            counts_df.groupBy(key).agg(F.sum("uses").alias("uses"))
        )
        log_bin, min_bin, cumulative_keys = F.floor(8 * F.log2("uses")), 0, 0
        for min_bin, n_keys in sorted(
            totals_df.groupBy(log_bin).count().collect(), reverse=True
        ):
            if (cumulative_keys := cumulative_keys + n_keys) >= k:
                break
        return (
            totals_df.filter(log_bin >= min_bin)
            .orderBy(F.desc("uses"), key)
            .limit(k)
            .toArrow()
        )
