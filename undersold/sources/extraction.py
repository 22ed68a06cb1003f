"""Result type for document extraction: the extracted rows and the rejected documents."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


class ExtractionResult(NamedTuple):
    """Extracted ``rows`` and rejected documents (``problems``), with the reason in ``problem``.

    Both come from a single pass over the documents.
    """

    rows: DataFrame
    problems: DataFrame

    def reported(self) -> DataFrame:
        """Log the number of rejected documents per reason and return the extracted rows."""
        for reason, count in sorted(self.problems.groupBy("problem").count().collect()):
            logger.warning("%d document(s) gave no rows: %s", count, reason)
        return self.rows
