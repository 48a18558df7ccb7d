"""Structured Streaming jobs. None sets a watermark, because arbitrarily late data must still be processed."""
