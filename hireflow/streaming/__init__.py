"""Continuous and incremental loading of uploads.

``uploads_stream`` reads uploaded files as a Structured Streaming source, and
``csv_folder`` reads CSV files landing in a folder; both handle each
micro-batch with ``foreachBatch``; every output of batch ``n``
is written to its own ``batch=n`` folder with overwrite, so a batch replayed
after a failure replaces its own output and the result is exactly once.
``incremental`` loads the uploads table in runs recorded in a ledger, so a
restarted run continues from the first upload not yet loaded.
"""
