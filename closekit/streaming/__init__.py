"""Structured Streaming versions of the close.

* ``ledger.enrich_stream``: ledger files as they arrive, enriched by a
  stream-static join (the batch enrichment applied to each micro-batch),
  written to an exactly-once file sink, with unreadable lines to a second
  sink.
* ``ledger.totals_stream``: running line counts and totals per company and
  posting month, a streaming aggregation.
* ``packages.movements_stream``: monthly movements as each month's package
  file arrives, the previous month's YTD kept as state between batches.

Progress lives in each query's checkpoint folder, so a restart neither loses
nor repeats a file.
"""
