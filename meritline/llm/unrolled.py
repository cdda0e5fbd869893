"""SQL builders that unroll the first iterations of a loop over an array column.

Spark interprets a lambda once per element, but generates code for expressions on
``get(array, i)``. Unrolled iterations are grouped into blocks that shorter arrays skip, and a
lambda handles any remaining elements. ``array_col`` must name a column without nulls, and
``term_fn`` returns the SQL expression for one element.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

Term = Callable[[str], str]


def xor_all(
    array_col: str, term_fn: Term, n_unrolled: int = 128, block_size: int = 16
) -> str:
    """Return SQL that XORs ``term_fn`` over all elements.

    The term must be of type long, and must evaluate to null for a null element.
    """
    blocks = _iter_term_blocks(
        array_col,
        lambda element: f"coalesce({term_fn(element)}, 0L)",
        n_unrolled,
        block_size,
    )
    # Keep the chains flat: Spark's parser retains a lot of memory after deeply nested parentheses.
    block_exprs = [
        f"if(size({array_col}) > {start}, {' ^ '.join(terms)}, 0L)"
        for start, terms in blocks
    ]
    tail = f"slice({array_col}, {n_unrolled + 1}, size({array_col}) - {n_unrolled})"
    tail_expr = f"aggregate({tail}, 0L, (bits, element) -> bits ^ {term_fn('element')})"
    return " ^ ".join(
        [*block_exprs, f"if(size({array_col}) > {n_unrolled}, {tail_expr}, 0L)"]
    )


def transform_first(
    array_col: str,
    length: str,
    term_fn: Term,
    n_unrolled: int = 32,
    block_size: int = 8,
) -> str:
    """Return SQL that maps ``term_fn`` over the first ``length`` elements, or all if fewer."""
    length = f"least({length}, size({array_col}))"
    block_exprs = [
        f"if({length} > {start}, array({', '.join(terms)}), array())"
        for start, terms in _iter_term_blocks(
            array_col, term_fn, n_unrolled, block_size
        )
    ]
    tail = f"slice({array_col}, {n_unrolled + 1}, {length} - {n_unrolled})"
    tail_expr = f"if({length} > {n_unrolled}, transform({tail}, element -> {term_fn('element')}), array())"
    return f"slice(concat({', '.join(block_exprs)}, {tail_expr}), 1, {length})"


def _iter_term_blocks(
    array_col: str, term_fn: Term, n_unrolled: int, block_size: int
) -> Iterator[tuple[int, list[str]]]:
    terms = [term_fn(f"get({array_col}, {i})") for i in range(n_unrolled)]
    return (
        (start, terms[start : start + block_size])
        for start in range(0, n_unrolled, block_size)
    )
