"""premia: premium collection and commission accounting on Spark.

The library takes a batch (or a file stream) of paid policy numbers, cleans and stages
them, validates them against the policy register and the general ledger, prices agent
commissions from day-band rules with withholding tax, generates gaplessly numbered
credit-note and receipt journals, nets each receipt against its premium invoice and
produces the daily reports.  Every step is a set-based DataFrame transformation over
the whole batch; nothing walks rows on the driver.
"""

from premia.config import PostingConfig, CommissionType, COMMISSION_TYPES

__version__ = "0.3.0"  # raise it when a job's results change: results of other versions aren't taken up again

__all__ = ["PostingConfig", "CommissionType", "COMMISSION_TYPES"]
