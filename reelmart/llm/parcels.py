"""Batch many small records for shuffling: one row per sender and receiver, with one binary column per field."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from reelmart.llm.arrays import (
    Ragged,
    ragged_to_binary,
    bytes_to_ragged,
    mark_run_starts,
)


class RecordCodec:
    """Serializes and deserializes records whose schema is given as a NumPy dtype per field."""

    def __init__(self, **dtypes: str):
        self.types = {name: np.dtype(dtype) for name, dtype in dtypes.items()}
        self.schema = ", ".join(
            ["receiver long", "sender long", *(f"{name} binary" for name in dtypes)]
        )

    def pack(
        self, sender: int, receivers: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Serialize records into one row per receiver, matching ``schema``."""
        order = np.argsort(
            receivers.astype(np.min_scalar_type(receivers.max(initial=0))),
            kind="stable",
        )
        receivers = receivers[order].astype(np.int64)
        starts = np.flatnonzero(mark_run_starts(receivers))
        offsets = np.append(starts, len(order))
        packed = {
            name: ragged_to_binary(
                Ragged(fields[name].astype(dtype, copy=False)[order], offsets)
            )
            for name, dtype in self.types.items()
        }
        return pa.table(
            {
                "receiver": receivers[starts],
                "sender": np.full(len(starts), sender),
                **packed,
            }
        )

    def unpack(self, table: pa.Table) -> Mapping[str, np.ndarray]:
        """Deserialize packed rows into one array per field, plus each record's ``sender``."""
        fields = {}
        for name, dtype in self.types.items():
            packed = bytes_to_ragged(table[name])
            fields[name], counts = (
                packed.values.view(dtype),
                packed.sizes // dtype.itemsize,
            )
        return {**fields, "sender": np.repeat(table["sender"].to_numpy(), counts)}
