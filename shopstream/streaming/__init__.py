"""Restartable Structured Streaming jobs over landed topic files.

Every job reads its topic with the fixed schema, keeps one copy of each landed
record in the state store, and publishes each output to its own folder through
``foreachBatch``. A micro-batch writes ``output=<name>/batch_id=N`` in overwrite
mode, so a batch replayed after a failure replaces its own earlier attempt:
each output is exactly-once, though not atomic across outputs.

Per-key results that outlive a micro-batch (running rating totals, each
customer's current vote) live in versioned tables under the job's run folder:
version N is version N-1 merged with batch N, so a replayed batch rewrites its
own version and nothing else.
"""
