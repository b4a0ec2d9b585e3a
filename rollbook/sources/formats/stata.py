"""Decoder for Stata (.dta) files."""

from collections.abc import Callable, Iterator

import pandas as pd

from rollbook.sources.formats import open_file

CHUNK_ROWS = 100_000


def decode(
    path: str, wanted: Callable, labelled: bool = False
) -> Iterator[pd.DataFrame]:
    with open_file(path) as file:
        with pd.read_stata(file, iterator=True) as reader:
            columns = list(filter(wanted, reader.variable_labels()))
        file.seek(0)
        options = {"convert_categoricals": labelled, "convert_dates": False}
        with pd.read_stata(
            file, columns=columns, chunksize=CHUNK_ROWS, **options
        ) as reader:
            yield from reader
