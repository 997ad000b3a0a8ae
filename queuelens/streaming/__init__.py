"""Continuous collection and incremental maintenance.

Stream sinks are idempotent per micro-batch (new keys are anti-joined against
the target, batch-keyed folders are overwritten), so a batch replayed from
the checkpoint after a failure neither loses nor repeats rows.
"""
