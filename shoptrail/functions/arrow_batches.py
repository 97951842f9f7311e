"""Map-side deduplication and pre-aggregation of Arrow batches to reduce shuffle size.

This is the only Python code that the clickstream jobs run on executors. The module is pickled by
value so executors do not need this package installed, and must not import anything else from it.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

VALUE_COUNTS = pa.schema(
    {"dimension": pa.string(), "key_value": pa.string(), "rows": pa.int64()}
)


def drop_copies(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows by `message_id` within each batch."""
    for batch in batches:
        _, first_indices = np.unique(batch["message_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def count_common_values(batches: Batches, min_share: float) -> Iterator[pa.RecordBatch]:
    """Count values that exceed `min_share` of their column's non-null values in each batch.

    The output schema is `VALUE_COUNTS`. A row with a null key holds the column's non-null total.
    """
    for batch in batches:
        rows = []
        for name in batch.schema.names:
            values = batch[name].drop_null()
            counts = pc.value_counts(values)
            frequent = counts.filter(
                pc.greater(counts.field("counts"), min_share * len(values))
            )
            rows.append((name, None, len(values)))
            rows += [
                (name, entry["values"], entry["counts"])
                for entry in frequent.to_pylist()
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(VALUE_COUNTS)))
