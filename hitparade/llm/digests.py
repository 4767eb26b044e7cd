"""SHA-256 over the texts of each group in their order, read as a stream.

A digest needs the bytes of its group one after another, so a group is dealt to
one task, which sorts it on disk if need be and holds one batch of it at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def ordered_digests(rows: DataFrame, key: str, order: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """One row per ``key``: the lowercase hex digest of each column of ``texts``, concatenated in ``order``.

    Null texts add nothing; a null key is a group of its own.  Columns keep their
    names and an empty table gives no row.
    """
    schema = rows.select(key).schema.simpleString()[len("struct<"):-1].replace(":", " ", 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                key: pa.array(keys, key_type), **{c: pa.array(d, pa.string()) for c, d in zip(texts, found)}})

        keys, found, running, key_type = [], [[] for _ in texts], None, None
        for batch in batches:
            key_type = batch.column(key).type
            columns = [batch.column(c).to_pylist() for c in texts]
            for at, this in enumerate(batch.column(key).to_pylist()):
                if running is None or this != keys[-1]:
                    if running:
                        for out, digest in zip(found, running):
                            out.append(digest.hexdigest())
                    if len(keys) >= 10_000:
                        yield done()
                        keys, found = [], [[] for _ in texts]
                    keys.append(this)
                    running = [hashlib.sha256() for _ in texts]
                for digest, column in zip(running, columns):
                    digest.update((column[at] or "").encode())
        if running:
            for out, digest in zip(found, running):
                out.append(digest.hexdigest())
            yield done()

    return (rows.select(key, *order, *texts).repartition(key).sortWithinPartitions(key, *order)
            .select(key, *texts).mapInArrow(run, ", ".join([schema, *[f"{c} string" for c in texts]])))
