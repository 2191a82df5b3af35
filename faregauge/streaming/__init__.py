"""Structured Streaming jobs on the price feed.

Each job returns a configured writer, so the caller chooses the trigger: ``start()`` to run
indefinitely, or :func:`faregauge.streaming.feeds.run_available_now` for a scheduled run.
Checkpoints are stored in the warehouse. Deliveries can arrive weeks late and must still be
processed, so no job uses a watermark; state is kept in partitioned tables instead of an unbounded
state store.
"""
