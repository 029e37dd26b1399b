"""DataFrame transformations: pipeline stages and skew-safe building blocks for the analyses.

The transformations in ``frames``, ``gate`` and ``normalize`` are stateless and support both batch and streaming.
"""
