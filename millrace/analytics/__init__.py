"""DataFrame analytics for streams, points, documents, hardware metrics and device readings."""
