"""Extract the main text of web pages using line-block text density.

Stripping the markup turns a page into a sequence of text lines separated by blank lines. The text
length summed over a sliding window of lines rises sharply where the article starts and drops to
zero where it ends, while menus and notices produce only low, narrow peaks. See Chen, "General Web
Page Text Extraction Based on the Line-Block Distribution Function" (2010).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from playtally.llm.batches import BatchTransform, apply_batch_transforms, iter_strings
from playtally.llm.html_lines import Line, Region, extract_text_lines

_BLANK_LINES_PER_CONTAINER = 2
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class _DenseSpan(NamedTuple):
    """A run of lines over which the window sum stays non-zero, and its peak window sum."""

    lines: list[Line]
    peak: int

    @property
    def has_title(self) -> bool:
        return any(line.tag == "h1" for line in self.lines)


def extract_main_text(
    pages: DataFrame,
    window: int = 3,
    surge: float = 0.4,
    html_col: str = "html",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns of ``pages`` (default: all) plus each page's :func:`main_text`.

    Each page is processed in full and independently, without a shuffle, so duplicate rows get the
    same text and empty input gives empty output. A null or empty page, or one without an article,
    yields an empty string. An existing ``text_col`` column is overwritten.
    """
    if window < 1 or not 0 <= surge <= 1:
        raise ValueError(
            "the window must hold a line at least, and the surge must be a share"
        )
    transform = BatchTransform(
        html_col,
        text_col,
        StringType(),
        lambda: partial(_extract_main_text_batch, window, surge),
    )
    return apply_batch_transforms(pages, [transform], keep)


def main_text(html: str, window: int = 3, surge: float = 0.4) -> str:
    """Return the main text blocks of an HTML page, joined by blank lines.

    Text density is summed over ``window`` lines, and the result runs from the first to the last
    span that reaches the threshold. The threshold is the fraction ``surge`` of the highest peak, so
    very short articles are also found. If the markup identifies an article containing the title or
    a span that reaches the threshold, that article's spans are used instead. Character references
    are decoded and whitespace is collapsed.
    """
    spans = list(
        _find_dense_spans(
            _pad_with_blank_lines(extract_text_lines(html), window), window
        )
    )
    threshold = surge * max((span.peak for span in spans), default=0)
    selected_spans = _select_spans_by_markup(
        spans, threshold
    ) or _select_spans_by_density(spans, threshold)
    return "\n\n".join(line.text for span in selected_spans for line in span.lines)


def _extract_main_text_batch(window: int, surge: float, pages: pa.Array) -> pa.Array:
    return pa.array(
        (main_text(html, window, surge) for html in iter_strings(pages)), pa.string()
    )


def _pad_with_blank_lines(lines: list[Line], window: int) -> list[Line | None]:
    """Insert blank lines for the containers between lines. A region boundary always ends a span."""
    padded_lines: list[Line | None] = []
    for prev_line, line in zip([None, *lines], lines):
        is_boundary = prev_line is None or prev_line.region != line.region
        n_blanks = (
            window
            if is_boundary
            else min(window, _BLANK_LINES_PER_CONTAINER * line.distance)
        )
        padded_lines += [*[None] * n_blanks, line]
    return padded_lines + [None] * window


def _content_length(line: Line | None) -> int:
    """Return the text length, counting links only in a marked article's headings and paragraphs."""
    if line is None:
        return 0
    if line.region and (line.tag == "p" or line.tag in _HEADING_TAGS):
        return len(line.text)
    return line.length if line.region or 3 * line.length >= len(line.text) else 0


def _find_dense_spans(
    padded_lines: list[Line | None], window: int
) -> Iterator[_DenseSpan]:
    lengths = [_content_length(line) for line in padded_lines]
    window_sum = peak = start = 0
    for end in range(window, len(padded_lines)):
        window_sum += lengths[end] - lengths[end - window]
        if window_sum and not peak:
            start = end
        elif peak and not window_sum:
            yield _DenseSpan(
                [line for line in padded_lines[start : end - window + 1] if line], peak
            )
        peak = max(peak, window_sum) if window_sum else 0


def _select_spans_by_markup(
    spans: list[_DenseSpan], threshold: float
) -> list[_DenseSpan]:
    """Select the spans of the most specific region with the title or a peak reaching ``threshold``.

    Marked regions with neither are treated as teasers.
    """
    for region in (Region.ARTICLE, Region.MAIN):
        region_spans = [span for span in spans if span.lines[0].region >= region]
        if any(span.has_title or span.peak >= threshold for span in region_spans):
            return region_spans
    return []


def _select_spans_by_density(
    spans: list[_DenseSpan], threshold: float
) -> list[_DenseSpan]:
    """Select all spans from the first to the last that reaches ``threshold``.

    A title span immediately before them is included, unless the first span has its own title.
    """
    dense_indices = [i for i, span in enumerate(spans) if span.peak >= threshold]
    if not dense_indices:
        return []
    first, last = dense_indices[0], dense_indices[-1]
    if first and spans[first - 1].has_title and not spans[first].has_title:
        first -= 1
    return spans[first : last + 1]
