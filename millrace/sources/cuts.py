"""Stream cuts: per-segment offsets that mark a position in a stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.functions.text import literal

# Capped because a cut is stored in the query plan and the checkpoint, like the offsets of any streaming source.
MAX_SEGMENTS = 100_000

# Up to this many segments, a cut expands to per-segment predicates that let Parquet skip row groups.
# Above it, a single offset bound is pushed down for all segments.
_MAX_LISTED_SEGMENTS = 64


@dataclass(frozen=True)
class StreamCut:
    """The next offset to read for each segment. Unlisted segments were opened after the cut."""

    offsets: dict[int, int]

    @classmethod
    def parse(cls, text: str) -> "StreamCut":
        """Parse comma-separated `segment:offset` pairs, as produced by `str`."""
        pairs = (pair.split(":") for pair in text.split(",") if pair)
        return cls({int(segment): int(offset) for segment, offset in pairs})

    @classmethod
    def from_rows(cls, df: DataFrame) -> "StreamCut":
        """Build a cut by collecting `segment_id` and `cut_offset` to the driver."""
        sorted_df = df.select("segment_id", "cut_offset").orderBy("segment_id")
        pairs = sorted_df.limit(MAX_SEGMENTS + 1).collect()
        if len(pairs) > MAX_SEGMENTS:
            raise ValueError(f"A cut cannot span more than {MAX_SEGMENTS} segments")
        return cls(dict(pairs))

    @classmethod
    def saved(cls, cuts_df: DataFrame, stream_name: str, cut_name: str) -> "StreamCut":
        """Look up a saved cut, raising `LookupError` if the name is unknown.

        A cut of an empty stream has no rows in `cuts_df`. A missing cut is therefore treated as empty if another
        stream has a cut with that name, or if this stream has no saved cuts.
        """
        stream_filter = f"stream_name = {literal(stream_name)}"
        name_filter = f"cut_name = {literal(cut_name)}"
        cut = cls.from_rows(cuts_df.filter(f"{stream_filter} AND {name_filter}"))
        if (
            not cut.offsets
            and cuts_df.filter(name_filter).isEmpty()
            and not cuts_df.filter(stream_filter).isEmpty()
        ):
            raise LookupError(f"Stream {stream_name!r} has no saved cut {cut_name!r}")
        return cut

    def __str__(self) -> str:
        return ",".join(
            f"{segment}:{offset}" for segment, offset in sorted(self.offsets.items())
        )

    def is_below(self) -> str:
        """Return a SQL predicate matching events before this cut."""
        pairs = sorted(self.offsets.items())
        if len(pairs) > _MAX_LISTED_SEGMENTS:
            map_entries = ", ".join(
                f"{segment}L, {offset}L" for segment, offset in pairs
            )
            exact_predicate = f"coalesce(event_offset < try_element_at(map({map_entries}), segment_id), false)"
            return (
                f"(event_offset < {max(self.offsets.values())}L AND {exact_predicate})"
            )
        predicates = [
            f"(segment_id = {segment}L AND event_offset < {offset}L)"
            for segment, offset in pairs
        ]
        return f"({' OR '.join(predicates) or 'false'})"

    def is_beyond(self) -> str:
        """Return a SQL predicate matching events at or after this cut."""
        if len(self.offsets) <= _MAX_LISTED_SEGMENTS:
            return f"NOT {self.is_below()}"
        segment_ids = ", ".join(f"{segment}L" for segment in self.offsets)
        pushdown_predicate = f"event_offset >= {min(self.offsets.values())}L OR segment_id NOT IN ({segment_ids})"
        return f"(({pushdown_predicate}) AND NOT {self.is_below()})"


@dataclass(frozen=True)
class CutRange:
    """A range of events from `start` (inclusive) to `end` (exclusive). None leaves that side unbounded."""

    start: StreamCut | None = None
    end: StreamCut | None = None

    def select(self, events_df: DataFrame) -> DataFrame:
        """Filter a batch or streaming DataFrame to the events in this range."""
        if self.start is not None:
            events_df = events_df.filter(self.start.is_beyond())
        return events_df if self.end is None else events_df.filter(self.end.is_below())

    def to_json(self) -> dict[str, str]:
        """Serialize the range to a JSON-compatible dict for `from_json`."""
        return {name: str(cut) for name, cut in vars(self).items() if cut is not None}

    @classmethod
    def from_json(cls, content: dict[str, str]) -> "CutRange":
        """Deserialize a range from the output of `to_json`."""
        return cls(**{name: StreamCut.parse(text) for name, text in content.items()})
