"""Repeat-sale property analytics on Spark, built around the forced sale discount.

The discount measures how far the price of a possibly forced sale falls below the property's
previous sale price, adjusted by the house price index (HPI).
"""

from undersold.operators.joins import DuplicateKeyError
from undersold.plans.area_lookup import prepare_lookup
from undersold.plans.discounts import Discounts, compute_discounts, prepare_sales
from undersold.plans.price_index import Period, prepare_index
from undersold.plans.run import DataFolder, run_discount_job
from undersold.rules import CORRECTED_RULES, DEFAULT_RULES, Rules
from undersold.session import get_session
from undersold.sources.sales_csv import read_sales_csv

__all__ = [
    "CORRECTED_RULES",
    "DEFAULT_RULES",
    "DataFolder",
    "Discounts",
    "DuplicateKeyError",
    "Period",
    "Rules",
    "compute_discounts",
    "get_session",
    "prepare_index",
    "prepare_lookup",
    "prepare_sales",
    "read_sales_csv",
    "run_discount_job",
]
