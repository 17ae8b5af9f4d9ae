"""Structured Streaming jobs that keep stored tables consistent with the batch results.

No watermark is used: card readers upload days late and ids can be resent at any time, so late data
must never be dropped. Every stream can be stopped at any point and resumed from its checkpoint.
"""
