"""Structured Streaming jobs over the order export as its files arrive.

Running totals are kept as per-micro-batch partial aggregates: ``foreachBatch``
writes batch ``n``'s partials to ``<sink>/batch_id=n``, replacing that folder
only, so a batch replayed after a restart overwrites itself instead of
counting twice, and the checkpoint's offset log guarantees no file is skipped.
Readers merge the partials with one more aggregate.
"""
