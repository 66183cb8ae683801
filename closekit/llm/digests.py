"""Digests of long ordered sequences whose parts lie in many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What an empty sequence gives.
EMPTY = hashlib.sha256(b"").hexdigest()


def sequence_digests(parts: DataFrame, key: str, order: list[str], texts: list[str]) -> DataFrame:
    """Per `key`, in the order given: n_parts, and for each text column its joined texts' `_sha256` and `_chars`.

    A null text adds nothing. A key's parts are read one after the other and
    never held together, so a sequence may be longer than a task's memory.
    """
    kind = parts.schema[key].dataType
    names = [f"{text}_{what}" for text in texts for what in ("sha256", "chars")]
    columns = ", ".join(f"{name} {'string' if name.endswith('sha256') else 'long'}" for name in names)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, started, count = None, False, 0
        running = [hashlib.sha256() for _ in texts]
        chars = [0] * len(texts)

        def row() -> tuple:
            return (current, count, *(x for pair in zip((r.hexdigest() for r in running), chars, strict=True) for x in pair))

        for batch in batches:
            done = []
            for name, *values in zip(batch.key, *(batch[text] for text in texts), strict=True):
                if not started or name != current:
                    if started:
                        done.append(row())
                    current, started, count = name, True, 0
                    running, chars = [hashlib.sha256() for _ in texts], [0] * len(texts)
                count += 1
                for n, value in enumerate(values):
                    if value:
                        running[n].update(value.encode())
                        chars[n] += len(value)
            yield pd.DataFrame(done, columns=["key", "n_parts", *names])
        if started:
            yield pd.DataFrame([row()], columns=["key", "n_parts", *names])

    # as text, so that a null key doesn't turn the others into floating-point numbers
    named = parts.withColumn("key", F.col(key).cast("string")).repartition("key").sortWithinPartitions("key", *order)
    digests = named.select("key", *texts).mapInPandas(read, f"key string, n_parts long, {columns}")
    return digests.select(F.col("key").cast(kind).alias(key), "n_parts", *names)
