"""Fingerprints from which two versions of a document can tell which paragraphs differ.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011; Eppstein et al., 2011)
of the text's paragraph digests. Each digest goes into one cell of each of three rows, and a cell keeps
a count, the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels the shared
paragraphs however many they are. A cell left with one digest gives it up, which may free others in turn.

Everything here is a column expression over one row, so nothing is shuffled and no Python runs in tasks.
A paragraph is a line that isn't blank, without its outer white space. Their order and repeats don't count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.columns import let, empty_if_null

# Cells per row in a stored fingerprint. Three rows of eight usually give up about a dozen digests.
DEFAULT_WIDTH = 8

_NUM_HASHES = 3
_GROWTH_FACTOR = 4
# Cell numbers are taken modulo the width, so after this many tries no wider table is left.
_MAX_ATTEMPTS = 24
# Peeling takes all free cells at once, and few such rounds. A table that needs more counts as too small.
_PEELING_ROUNDS = 16

_CELLS_TYPE = (
    "array<struct<cell: bigint, count: bigint, digests: bigint, checks: bigint>>"
)
_DIGESTS_TYPE = "array<bigint>"


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add the fingerprint of each whole text. Its size is bounded by `width`, however long the text is.

    It reads `width/paragraphs/` and then `cell:count:digests:checks;` for each cell in use. Equal texts have
    equal fingerprints, and null, empty and blank texts share that of no paragraphs. Rows don't affect each other.
    """
    if not 1 <= width <= 4096:
        raise ValueError("width must be from 1 to 4096.")

    def written(digests: Column) -> Column:
        cells = F.transform(
            _sum_cell_updates(_build_cell_updates(digests, 1, F.lit(width))),
            lambda cell: F.concat_ws(
                ":",
                cell["cell"],
                cell["count"],
                F.hex(cell["digests"]),
                F.hex(cell["checks"]),
            ),
        )
        return F.concat_ws(
            "/",
            F.lit(width),
            F.size(digests),
            F.array_join(F.array_append(cells, ""), ";"),
        )

    return docs.withColumn(name, let(paragraph_digests(text), written))


def paragraph_digests(text: Column | str) -> Column:
    """The distinct XXH64 digests of a text's paragraphs."""
    paragraphs = F.regexp_extract_all(empty_if_null(text), F.lit(r"\S(?:[^\n]*\S)?"), 0)
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def diff_fingerprints(
    old: Column | str,
    new: Column | str,
    texts: tuple[Column | str, Column | str] | None = None,
) -> Column:
    """What changed between two fingerprints, as a struct.

    `removed` and `added` are the sorted digests of the paragraphs that only the old and only the new
    version has. `likeness` is the share of all their paragraphs that both have; 1 if neither has any.

    If the fingerprints are too small for their difference, or unequal in width, both tables are built again
    from the old and new `texts`, four times as wide each time, until peeling succeeds. `width` is the one
    that did. Without `texts` the result is null in that case, and it is null for a null fingerprint.
    """

    def compared(pair: Column) -> Column:
        before, after = pair[0], pair[1]
        negated = F.transform(
            after["cells"], lambda cell: cell.withField("count", -cell["count"])
        )
        first_try = _peel_table(
            _sum_cell_updates(F.concat(before["cells"], negated)), before["width"]
        )
        outcome = F.when(before["width"] == after["width"], first_try)
        if texts:
            outcome = F.coalesce(
                outcome, _retry_with_wider_tables(*texts, before["width"])
            )
        return let(
            outcome,
            lambda found: F.when(
                found.isNotNull(), _build_diff_result(found, before["paragraphs"])
            ),
        )

    known = F.isnotnull(old) & F.isnotnull(new)
    return F.when(
        known, let(F.transform(F.array(old, new), _parse_fingerprint), compared)
    )


def _parse_fingerprint(fingerprint: Column) -> Column:
    def cell(fields: Column) -> Column:
        return F.struct(
            fields[0], fields[1], F.conv(fields[2], 16, -10), F.conv(fields[3], 16, -10)
        )

    def table(parts: Column) -> Column:
        used = F.array_remove(F.split(parts[2], ";"), "")
        cells = F.transform(
            used, lambda written: let(F.split(written, ":"), cell)
        ).cast(_CELLS_TYPE)
        return _named_struct(
            width=parts[0].cast("long"), paragraphs=parts[1].cast("long"), cells=cells
        )

    return let(F.split(fingerprint, "/"), table)


def _build_diff_result(found: Column, old_paragraphs: Column) -> Column:
    shared = old_paragraphs - F.size(found["removed"])
    either = old_paragraphs + F.size(found["added"])
    return _named_struct(
        removed=F.sort_array(found["removed"]),
        added=F.sort_array(found["added"]),
        likeness=F.when(either > 0, shared / either).otherwise(1.0),
        width=found["width"],
    )


def _retry_with_wider_tables(
    old_text: Column | str, new_text: Column | str, failed_width: Column
) -> Column:
    """The outcome of the first wider table that peels."""

    def tries(digests: Column) -> Column:
        def attempt(width: Column) -> Column:
            return _peel_table(
                _sum_cell_updates(
                    F.concat(
                        _build_cell_updates(digests[0], 1, width),
                        _build_cell_updates(digests[1], -1, width),
                    )
                ),
                width,
            )

        widths = F.transform(
            F.lit([_GROWTH_FACTOR**step for step in range(1, _MAX_ATTEMPTS)]),
            lambda by: by * failed_width,
        )
        # A table gives up at most one digest per cell, and at least the surplus of one version must come out.
        hopeful = F.filter(
            widths,
            lambda width: width
            >= F.abs(F.size(digests[0]) - F.size(digests[1])) / _NUM_HASHES,
        )
        nothing = F.lit(None).cast(
            f"struct<removed: {_DIGESTS_TYPE}, added: {_DIGESTS_TYPE}, width: bigint>"
        )
        return F.aggregate(
            hopeful, nothing, lambda found, width: F.coalesce(found, attempt(width))
        )

    return let(F.array(paragraph_digests(old_text), paragraph_digests(new_text)), tries)


def _peel_table(cells: Column, width: Column) -> Column:
    """The digests that a difference of two tables holds, by side; null if some cells won't come free."""

    def free_digests(left: Column, count: int) -> Column:
        alone = F.filter(
            left,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == _checksum(cell["digests"])),
        )
        return F.array_distinct(alone["digests"])

    def take_out(state: Column) -> Callable[[Column], Column]:
        return lambda free: F.when(
            F.size(free[0]) + F.size(free[1]) > 0,
            _named_struct(
                left=_sum_cell_updates(
                    F.concat(
                        state["left"],
                        _build_cell_updates(free[0], -1, width),
                        _build_cell_updates(free[1], 1, width),
                    )
                ),
                removed=F.concat(state["removed"], free[0]),
                added=F.concat(state["added"], free[1]),
            ),
        )

    def peel(state: Column, _: Column) -> Column:
        free = F.array(free_digests(state["left"], 1), free_digests(state["left"], -1))
        return F.when(F.size(state["left"]) > 0, let(free, take_out(state))).otherwise(
            state
        )

    def outcome(state: Column) -> Column:
        return F.when(
            F.size(state["left"]) == 0,
            _named_struct(removed=state["removed"], added=state["added"], width=width),
        )

    none = F.array().cast(_DIGESTS_TYPE)
    start = _named_struct(left=cells.cast(_CELLS_TYPE), removed=none, added=none)
    return F.aggregate(F.array_repeat(F.lit(0), _PEELING_ROUNDS), start, peel, outcome)


def _build_cell_updates(digests: Column, count: int, width: Column) -> Column:
    """What adding each digest `count` times does to its three cells."""

    def entry(digest: Column, row: Column) -> Column:
        cell = F.pmod(F.xxhash64(digest, row), width) + (row - 1) * width
        return _named_struct(
            cell=cell,
            count=F.lit(count).cast("long"),
            digests=digest,
            checks=_checksum(digest),
        )

    rows = F.lit(list(range(1, _NUM_HASHES + 1)))
    return F.flatten(
        F.transform(
            rows, lambda row: F.transform(digests, lambda digest: entry(digest, row))
        )
    )


def _sum_cell_updates(entries: Column) -> Column:
    """The table that some entries add up to. It lists only cells in use, so its cost doesn't grow with its width."""

    def add(total: Column, entry: Column) -> Column:
        return _named_struct(
            cell=total["cell"],
            count=total["count"] + entry["count"],
            digests=total["digests"].bitwiseXOR(entry["digests"]),
            checks=total["checks"].bitwiseXOR(entry["checks"]),
        )

    def totals(ordered: Column) -> Column:
        def total(start: Column, stop: Column) -> Column:
            return F.aggregate(
                F.slice(ordered, start + 2, stop - start - 1), ordered[start], add
            )

        bounds = F.filter(
            F.sequence(F.lit(0), F.size(ordered)),
            lambda at: ~F.get(ordered, at)["cell"].eqNullSafe(
                F.get(ordered, at - 1)["cell"]
            ),
        )
        return let(
            bounds,
            lambda at: F.transform(
                F.slice(at, 2, F.size(at)), lambda stop, run: total(at[run], stop)
            ),
        )

    return F.filter(
        let(F.sort_array(entries), totals),
        lambda cell: (cell["count"] != 0) | (cell["checks"] != 0),
    )


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
