"""Structured Streaming jobs: continuous loading, collection and live views.

Each job reads files as they arrive, keeps its progress (and any aggregation state) in a
checkpoint folder, and runs with ``trigger(availableNow=True)``: process what has arrived,
then stop. Running it again with the same checkpoint resumes where it stopped. Outputs are
written per micro-batch into a ``batch_id=N`` folder that a retried batch overwrites, so a
batch's effect lands exactly once.
"""
