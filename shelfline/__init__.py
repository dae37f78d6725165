"""Prepare and audit a retail product catalog with Spark.

The package converts products from point-of-sale (POS) tables or manually maintained staging sheets
into a storefront import feed, and finds stock that is not yet listed on the storefront.
"""

from shelfline.rules import DEFAULT_RULES, Rules
from shelfline.session import build_session

__all__ = ["DEFAULT_RULES", "Rules", "build_session"]
