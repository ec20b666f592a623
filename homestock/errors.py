"""Exceptions that fail a job before it can publish incorrect results."""


class DataError(ValueError):
    """The data failed validation. Retrying with the same input will not help."""


class FeedError(DataError):
    """An input feed is missing, unreadable or does not match its declared schema."""

    def __init__(self, feed: str, reason: str) -> None:
        super().__init__(f"feed '{feed}': {reason}")
        self.feed = feed
