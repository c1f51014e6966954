"""Streaming jobs that update tables as trade or revision files arrive.

Each job takes a stream from ``read_deliveries`` and a warehouse, and returns its running queries.
By default a query processes the available data and stops; with ``every`` it keeps running. Its
checkpoint is stored alongside its table, so it can be restarted without data loss or duplicates.
"""
