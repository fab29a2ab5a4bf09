"""Runnable jobs: each takes a session and a landing folder of raw sources.

A job reads the raw sources it needs, builds its plan and returns the
resulting DataFrame; jobs that publish tables also write them to the
namespace given (``marketplace`` by default) before returning them.
"""

DEFAULT_NAMESPACE = "marketplace"
