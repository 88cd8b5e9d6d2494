"""Tunable parameters of trend detection, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone

MICROS = 1_000_000


def utc(text: str) -> datetime:
    """Parse an ISO 8601 instant (``Z`` allowed) into an aware UTC datetime."""
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def micros(delta: timedelta) -> int:
    """A duration in whole microseconds."""
    return (delta.days * 86_400 + delta.seconds) * MICROS + delta.microseconds


def epoch_micros(instant: datetime) -> int:
    """An aware instant as microseconds since the Unix epoch."""
    return micros(instant - datetime(1970, 1, 1, tzinfo=timezone.utc))


@dataclass(frozen=True)
class TrendConfig:
    """Sliding-window trend detection settings.

    ``size`` must be a whole multiple of ``slide``. With ``coverage`` set to
    ``(start, end)``, only windows that lie inside it together with their
    previous window are reported; otherwise every keyword looks new at the
    start of the data.
    """

    size: timedelta = timedelta(minutes=10)
    slide: timedelta = timedelta(minutes=5)
    min_frequency: int = 5
    min_authors: int = 3
    min_growth: float = 50.0
    min_confidence: float = 0.8
    top_k: int = 10
    samples: int = 3
    coverage: tuple[datetime, datetime] | None = None

    def __post_init__(self):
        if micros(self.slide) <= 0 or micros(self.size) % micros(self.slide):
            raise ValueError("window size must be a positive multiple of the slide")

    @property
    def size_us(self) -> int:
        return micros(self.size)

    @property
    def slide_us(self) -> int:
        return micros(self.slide)

    @property
    def panes(self) -> int:
        """Slide-wide panes per window."""
        return self.size_us // self.slide_us

    def with_(self, **changes) -> "TrendConfig":
        return replace(self, **changes)


# The observed two weeks of the feed, used as the default reporting coverage.
FEED_COVERAGE = (utc("2026-03-02T00:00:00Z"), utc("2026-03-16T00:00:00Z"))

DEFAULT_TRENDS = TrendConfig(coverage=FEED_COVERAGE)
DAILY_TRENDS = TrendConfig(size=timedelta(hours=24), slide=timedelta(hours=6),
                           coverage=FEED_COVERAGE)
