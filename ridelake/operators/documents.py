"""Text extraction from document files.

Text dumps (as written by ``pdftotext``: UTF-8 with a form feed between pages)
are decoded by Spark's own functions. For other formats the caller gives a page
extractor, which receives the files in Arrow batches (``mapInPandas``). A file
that fails gives a row with null text and the error, never a failed job. A page
extractor holds one batch of file bytes in memory: for large documents lower
``spark.sql.execution.arrow.maxRecordsPerBatch`` for the session running the
extraction.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions with each task, so executors need not have
# the package installed to run the extraction.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_BREAK, PAGE_JOINT = "\f", "\n\n"
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def join_pages(pages: list[str]) -> str:
    """Pages joined by a blank line, outer white space removed."""
    return PAGE_JOINT.join(pages).strip()


def text_dumps(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``path, text, error`` for every text dump; exactly one of text and error is null."""
    pages = F.try_validate_utf8(F.col(content_col).cast("string"))
    text = F.btrim(F.replace(pages, F.lit(PAGE_BREAK), F.lit(PAGE_JOINT)), F.lit(WHITE_SPACE))
    error = F.when(pages.isNull(), F.lit("UnicodeDecodeError: the file is not UTF-8 text"))
    return files.select(path_col, text.alias("text"), error.alias("error"))


def extract_text(files: DataFrame, page_extractor: Callable[[bytes], list[str]],
                 path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``path, text, error`` for every file row, as ``text_dumps`` gives them, by a
    function from a file's bytes to its pages."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, errors = [], []
            for content in batch[content_col]:
                try:
                    texts.append(join_pages(page_extractor(bytes(content))))
                    errors.append(None)
                except Exception as err:  # one bad file must not fail the job
                    texts.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            yield pd.DataFrame({path_col: batch[path_col], "text": texts, "error": errors})

    return files.select(path_col, content_col).mapInPandas(
        run, f"{path_col} string, text string, error string")
