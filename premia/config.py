"""Constants and run parameters of the posting and intake jobs.

All codes that decide an amount, an account or a row count live here, in one frozen
object, so that a run is a pure function of its input tables and this configuration.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime


@dataclass(frozen=True)
class CommissionType:
    """One commission type and the accounts it posts to."""

    code: int
    name: str
    order: int  # position in the priced output: early, collection, basic
    accrual_serial: int
    debit_account: int  # expense account debited by the accrual and the credit note
    accrual_credit_account: int
    cn_sub_type: int


# Commission types with output order, accrual serial, debit account, accrual credit
# account and credit-note sub-type (1 early, 2 collection, 6 basic).
COMMISSION_TYPES: tuple[CommissionType, ...] = (
    CommissionType(1, "Early", 1, 2, 4617, 4508, 1),
    CommissionType(2, "Collection", 2, 3, 4618, 4508, 13),
    CommissionType(6, "Basic", 3, 1, 4616, 4507, 4),
)


@dataclass(frozen=True)
class PostingConfig:
    """Parameters of one posting run.

    ``as_of`` is the run's clock: the payment date of commissions, the period of journal
    references and the timestamp stamped on every written row.  Nothing reads the wall
    clock.
    """

    as_of: datetime = datetime(2026, 12, 1, 10, 0, 0)
    default_currency: str = "EGP"
    default_payment_method: int = 4
    default_branch: int = 1241
    branch_register: tuple[int, int] = (1201, 1260)
    collection_cashier: int = 1923
    receipt_cashier: int = 1904
    bank_id: int = 142
    bank_branch_id: int = 182
    payment_account: int = 4374
    receivable_account: int = 4430
    cash_account: int = 4825
    tax_account: int = 4522
    commission_payable_account: int = 4508
    agent_role: int = 3
    commission_roles: tuple[int, ...] = (1, 2)
    premium_journal_type: int = 6
    credit_note_type: int = 7
    receipt_type: int = 2
    collection_type: int = 1
    collection_source: str = "COL"
    receipt_source: str = "RCT"
    credit_note_prefix: str = "CN-COL-01"
    receipt_prefix: str = "RV-RCT-01"
    success_statuses: tuple[int, ...] = (3,)
    # "ledger": the receipt names the party of the newest credit-note invoice in the
    # whole ledger; "policy": the policy's own agent, else its customer.
    receipt_agent_scope: str = "ledger"
    commission_types: tuple[CommissionType, ...] = field(default=COMMISSION_TYPES)

    @property
    def run_date(self) -> date:
        return self.as_of.date()

    @property
    def fiscal_year(self) -> int:
        return self.as_of.year
