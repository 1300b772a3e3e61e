"""Main content extraction from web pages using line-block text density.

Stripping the markup leaves one line per text block and one blank line per tag between blocks. The sliding-window sum
of line lengths rises sharply where the article starts and drops to zero where it ends. Elements that the page labels
as boilerplate are stripped along with the markup, so a long comment is not mistaken for the article.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from spinlake.llm.markup import Line, extract_visible_lines


@dataclass(frozen=True)
class LineBlockSettings:
    """Text density thresholds for main content extraction.

    Line lengths are summed over ``window`` lines, and a segment is a candidate if that sum reaches ``surge``
    characters. The highest-weight candidate is the article. Others with at least ``share`` of its weight are included.
    """

    window: int = 3
    surge: int = 86
    share: float = 0.5


def extract_main_text(
    pages: DataFrame, settings: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Replace the ``html`` column with the page's main ``text``, preserving all rows and other columns.

    Blocks are joined with a single space. Null, empty and boilerplate-only pages produce an empty string.
    Pages are never truncated, malformed markup is tolerated, and an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text(markup: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", settings) for page in markup],
            pa.string(),
        )

    return pages.withColumn("text", extract_text(col("html").cast("string"))).drop(
        "html"
    )


def extract_page_text(
    html: str, settings: LineBlockSettings = LineBlockSettings()
) -> str:
    """Extract one page's main text, from the first selected high-density segment through the last."""
    lines = extract_visible_lines(html)
    if not lines:
        return ""
    positions = np.cumsum([line.blanks_above + 1 for line in lines])
    lengths = np.bincount(positions, [line.weight for line in lines])
    density = np.convolve(lengths, np.ones(settings.window))
    starts, ends = (
        np.flatnonzero(np.diff(density > 0, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    weights = np.add.reduceat(density, starts)
    peaks = np.maximum.reduceat(density, starts)
    segments = [
        lines[start:end]
        for start, end in zip(
            positions.searchsorted(starts), positions.searchsorted(ends)
        )
    ]

    # The first segment with a headline followed by text starts the article, regardless of its length.
    headline_indices = [
        i for i, segment in enumerate(segments) if _has_headline(segment)
    ][:1]
    weights[peaks < min(settings.surge, peaks.max())] = 0
    weights[: min(headline_indices, default=0)] = 0
    selected_indices = (
        headline_indices
        + np.flatnonzero(
            (weights > 0) & (weights >= settings.share * weights.max())
        ).tolist()
    )
    article_lines = [
        line
        for segment in segments[min(selected_indices) : max(selected_indices) + 1]
        for line in segment
    ]
    return " ".join(line.text for line in _remove_menus(article_lines))


def _has_headline(lines: list[Line]) -> bool:
    non_link_lines = [line for line in lines if not line.is_link]
    return any(line.is_headline for line in non_link_lines[:-1])


def _remove_menus(lines: list[Line]) -> list[Line]:
    """Drop link-only lines as navigation, except for single links surrounded by text."""
    runs = [list(run) for _, run in groupby(lines, lambda line: line.is_link)]
    interior = range(1, len(runs) - 1)
    return [
        line
        for i, run in enumerate(runs)
        if not run[0].is_link or (len(run) == 1 and i in interior)
        for line in run
    ]
