"""Structured Streaming jobs that keep figures and tables current as rows arrive.

Every job writes through `foreachBatch` into versioned stores (see
casebook.sources.store): each micro-batch produces whole new versions and
commits them with its batch id, so a batch replayed after a restart from the
checkpoint produces the same versions again. Streaming state is kept small
(one key per month or per distinct day span); record-level state lives in
the stored tables, not in the streaming state store.
"""
