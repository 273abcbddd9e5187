"""Deduplicate a stream of lines using one bit of state per line."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cartilha.model import SRC_FILE, SRC_POS

# Each state row covers 2**BLOCK_BITS positions of a file, so large files are split across tasks.
BLOCK_BITS = 14


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines by source file and position, regardless of how late duplicates arrive."""
    block_size = 2**BLOCK_BITS

    def deduplicate_block(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        bitmap = np.frombuffer(state.get[0] if state.exists else b"\0", np.uint8)
        seen = np.unpackbits(bitmap, count=block_size).astype(bool)
        for batch in batches:
            offsets, row_indices = np.unique(
                batch[SRC_POS].to_numpy() % block_size, return_index=True
            )
            row_indices = row_indices[~seen[offsets]]
            seen[offsets] = True
            yield batch.iloc[row_indices]
        state.update((np.packbits(seen).tobytes().rstrip(b"\0"),))

    blocks_df = lines_df.withColumn("block", F.shiftright(SRC_POS, BLOCK_BITS))
    return (
        blocks_df.groupBy(SRC_FILE, "block")
        .applyInPandasWithState(
            deduplicate_block,
            blocks_df.schema,
            "seen binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .drop("block")
    )
