"""Structured Streaming jobs that incrementally update warehouse tables.

Each ``start_*`` function takes a streaming DataFrame and a warehouse and returns the running
query. By default it stops once it has caught up; pass a trigger ``interval`` to keep it running.

Client clocks are unreliable and events can arrive weeks late, so no job uses a watermark. Late
data is never dropped, and results do not depend on batch boundaries, arrival order or restarts.
"""
