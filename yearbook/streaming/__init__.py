"""Structured Streaming jobs that incrementally update tables as pages and facts arrive.

No watermarks are used, because rows can arrive days late and must still be processed. Every sink is
idempotent, so results are independent of arrival order, batch boundaries and restarts.
"""
