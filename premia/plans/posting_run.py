"""One posting run over a batch of pending policies, as a lazy DataFrame plan.

The run is built from two shared frames: ``posted`` (one row per policy that posts,
with its context, ledger link and every id it is given) and ``notes`` (one row per
credit note, i.e. per posting commission line).  Every output table is a projection of
one of them, generated in its final state, so nothing is updated after it is written.

Order of work: pending set -> context, ledger link, parties -> commission pricing ->
validation -> gapless numbering of the policies that pass -> output tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.config import PostingConfig
from premia.functions import running_sums
from premia.functions.clock import ts_literal
from premia.operators import commission as C
from premia.operators import enrich as E
from premia.operators import maintenance as M
from premia.operators import numbering as N
from premia.operators import staging as S
from premia.operators import validate as V
from premia.plans.versions import fingerprint, split_files
from premia.session import stored
from premia.sources.tables import Ledger

KEYS = ["policy_number"]


def _one_row(df: DataFrame) -> DataFrame:
    """Tag a single-row frame with a constant join key (it is broadcast, a proven size)."""
    return F.broadcast(df.withColumn("_k", F.lit(0)))


def _per_policy(df: DataFrame) -> DataFrame:
    """Mark a frame of one row per policy as the hashed side of a join.

    Such rows spread evenly, so each task's share is small.  Sorting both sides instead is
    slow, since policy numbers begin alike, and worst for the many lines of a policy.
    """
    return df.hint("shuffle_hash")


class PostingRun:
    """Lazy frames of one posting run.

    ``requests`` (optional) replaces the pending set: rows with ``id``,
    ``policy_number``, ``position`` and optionally ``element_id`` and
    ``pre_accepted`` (a name already accepted, rejected as ``ALREADY_PROCESSED``).
    ``numbered`` (optional) holds all collections whose ids are taken, where that is more
    than the ledger still has.
    """

    def __init__(
        self,
        ledger: Ledger,
        cfg: PostingConfig | None = None,
        requests: DataFrame | None = None,
        numbered: DataFrame | None = None,
    ):
        self.ledger = ledger
        self._numbered = numbered
        self.cfg = cfg or PostingConfig()
        self._requests = requests

    def _side_by_side(self, *steps: str) -> None:
        """Compute steps that don't need each other at the same time.

        One step alone leaves cores idle while its last tasks end.
        """
        with ThreadPoolExecutor(len(steps)) as pool:
            list(pool.map(lambda step: getattr(self, step), steps))

    # ----------------------------------------------------------------- inputs
    @cached_property
    def pending(self) -> DataFrame:
        if self._requests is not None:
            req = self._requests
            if "pre_accepted" not in req.columns:
                req = req.withColumn("pre_accepted", F.lit(False))
            if "element_id" not in req.columns:
                req = req.withColumn("element_id", F.lit(None).cast("string"))
            return stored(req)
        rows = S.pending_policies(self.ledger["staged_policies"], self.ledger["accepted_policies"])
        return stored(rows.withColumn("pre_accepted", F.lit(False)))

    @cached_property
    def numbers(self) -> DataFrame:
        return self.pending.select("policy_number").distinct()

    @cached_property
    def policies(self) -> DataFrame:
        """All rows of the requested policies in the register."""
        return stored(self.ledger["policies"].drop("subject_ids").join(self.numbers, "policy_number", "left_semi"))

    @cached_property
    def installments(self) -> DataFrame:
        """Installments of the requested policies; most steps reach the ledger through them."""
        ids = self.policies.select("policy_id")
        return stored(self.ledger["installments"].drop("due_date", "amount").join(ids, "policy_id", "left_semi"))

    @cached_property
    def context(self) -> DataFrame:
        L = self.ledger
        return stored(E.policy_context(self.numbers, self.policies, L["parties"], L["exchange_rates"], self.cfg))

    @cached_property
    def link(self) -> DataFrame:
        L = self.ledger
        return stored(E.ledger_link(self.context, self.installments, L["journals"], L["invoices"], self.cfg))

    @cached_property
    def cost_centers(self) -> DataFrame:
        return stored(E.cost_center_lookup(self.context, self.installments, self.ledger["journal_lines"]))

    @cached_property
    def netting(self) -> DataFrame:
        return stored(E.netting_invoice(self.link, self.ledger["invoices"]))

    # ------------------------------------------------------------- commission

    @cached_property
    def basis(self) -> DataFrame:
        L = self.ledger
        return stored(C.commission_basis(self.context, self.policies, self.installments, L["journals"], L["journal_lines"], self.cfg))

    @cached_property
    def days(self) -> DataFrame:
        return self.context.select(
            "policy_number", "agent_id", "effective_date", C.commission_days(F.col("effective_date"), F.lit(self.cfg.run_date)).alias("days")
        )

    @cached_property
    def rule_match(self) -> DataFrame:
        inputs = self.basis.join(self.days.select("policy_number", "agent_id", "days"), "policy_number")
        return C.commission_rule_match(inputs, self.ledger["commission_rules"], KEYS)

    @cached_property
    def rule_fallback(self) -> DataFrame:
        return C.commission_rule_fallback(self.rule_match, KEYS, self.cfg)

    @cached_property
    def tax(self) -> DataFrame:
        return C.commission_tax_lookup(self.basis, self.context, self.ledger["parties"])

    @cached_property
    def rates(self) -> DataFrame:
        return stored(C.commission_rates(self.rule_fallback, self.tax, KEYS, self.cfg))

    @cached_property
    def amounts(self) -> DataFrame:
        return C.commission_amounts(self.rates, self.context, KEYS)

    def priced_on(self, requests: DataFrame) -> DataFrame:
        """Commission lines of ``requests``, distinct rows of ``policy_number`` and
        ``payment_date``, priced as in a run on that date; no validation applies."""
        keys = ["policy_number", "payment_date"]
        ctx = self.context.select("policy_number", "effective_date", "agent_id", "net_premium")
        days = C.commission_days(F.col("effective_date"), F.col("payment_date"))
        asked = requests.join(ctx, "policy_number").select(*keys, "agent_id", days.alias("days"))
        basis = self.basis.join(asked, "policy_number")
        matched = C.commission_rule_match(basis, self.ledger["commission_rules"], keys)
        kept = C.commission_rule_fallback(matched, keys, self.cfg)
        rates = C.commission_rates(kept, self.tax, keys, self.cfg)
        return C.commission_amounts(rates, ctx, keys).join(asked.select(*keys, "days"), keys)

    @cached_property
    def eligibility(self) -> DataFrame:
        linked = self.link.filter(F.col("linked"))
        flags = E.receivable_without_agent(linked, self.ledger["journal_lines"], self.cfg)
        has_rule = self.rates.select("policy_number").distinct().withColumn("has_rule", F.lit(True))
        out = flags.join(has_rule, "policy_number", "left")
        return out.select(
            "policy_number",
            "null_agent_line",
            F.coalesce(F.col("has_rule"), F.lit(False)).alias("has_rule"),
            (F.coalesce(F.col("has_rule"), F.lit(False)) & ~F.col("null_agent_line")).alias("eligible"),
        )

    # ------------------------------------------------------------- validation

    def _price_and_link(self) -> None:
        """Compute what validation needs of the ledger."""
        self.policies  # both steps below read them
        self._side_by_side("context", "installments")
        self._side_by_side("link", "basis")

    @cached_property
    def facts(self) -> DataFrame:
        """One row per requested number with everything validation needs."""
        req = self.pending.groupBy("policy_number").agg(
            F.bool_or("pre_accepted").alias("pre_accepted"), F.min("position").alias("first_position")
        )
        ctx = self.context.select(
            "policy_number", "policy_id", "customer_id", "customer_found", "agent_found", "agent_id", "net_premium",
            "rate", F.lit(True).alias("has_policy"),
        )
        link = self.link.select("policy_number", "linked")
        out = req.join(_per_policy(ctx), "policy_number", "left").join(_per_policy(link), "policy_number", "left")
        out = out.withColumn("has_policy", F.coalesce(F.col("has_policy"), F.lit(False)))
        return out.withColumn("pre_reason", V.ledger_reason(out))

    @cached_property
    def checked(self) -> DataFrame:
        """The outcome of the ledger checks of each requested number, whether it earns
        commission, and what that is computed from."""
        out = self.facts.join(_per_policy(self.eligibility), "policy_number", "left")
        return stored(out.select(
            "policy_number", "first_position", "pre_reason", "agent_id", "net_premium", "rate", "null_agent_line", "has_rule", "eligible",
        ))

    @cached_property
    def posting_amounts(self) -> DataFrame:
        """Posting lines of policies passing the ledger checks that earn commission.

        Policies are chosen before their lines join, so the many lines join only once.
        """
        earning = self.checked.filter(F.col("pre_reason").isNull() & F.col("eligible"))
        return stored(C.commission_posting_amounts(C.commission_amounts(self.rates, _per_policy(earning), KEYS, keep=["rate"])))

    @cached_property
    def reasons(self) -> DataFrame:
        """The rejection reason of each requested number, if any, and its posting lines."""
        self._price_and_link()
        # Numbers with a fault are few, so these are looked for and not all are summed up.
        undated = self.basis.filter(F.col("effective_date").isNull()).select("policy_number").distinct()
        unrated = self.rates.filter(F.col("percentage").isNull()).select("policy_number").distinct()
        faulty = undated.union(unrated).distinct().withColumn("_faulty", F.lit(True))
        lines = self.posting_amounts.groupBy("policy_number").agg(F.count(F.lit(1)).alias("n_lines"))
        out = self.checked.join(_per_policy(lines), "policy_number", "left").join(faulty, "policy_number", "left")
        out = out.withColumn("n_lines", F.coalesce(F.col("n_lines"), F.lit(0)).cast("long"))
        no_premium = F.coalesce(F.col("has_rule"), F.lit(False)) & F.col("net_premium").isNull()
        out = out.withColumn("bad_input", F.coalesce(F.col("_faulty"), F.lit(False)) | no_premium).withColumn(
            "agent_missing", (F.col("n_lines") > 0) & (F.col("agent_id").isNull() | (F.col("agent_id") == 0))
        )
        return stored(out.select("policy_number", "first_position", V.full_reason(F.col("pre_reason")).alias("reason"), "n_lines", "agent_id"))

    @cached_property
    def validation(self) -> DataFrame:
        return V.judge_rows(self.pending, _per_policy(self.reasons))

    # -------------------------------------------------------------- numbering
    @cached_property
    def offsets(self) -> DataFrame:
        """One row: current largest ids and serials, stored counters and the newest
        credit-note party of the ledger."""
        L = self.ledger
        col = (self._numbered or L["collections"]).agg(
            F.coalesce(F.max("collection_id"), F.lit(0)).cast("long").alias("max_collection_id"),
            F.coalesce(F.max("serial"), F.lit(0)).cast("long").alias("max_collection_serial"),
        )
        jr = L["journals"].agg(F.coalesce(F.max("journal_id"), F.lit(0)).cast("long").alias("max_journal_id"))
        inv = L["invoices"].agg(F.coalesce(F.max("invoice_serial"), F.lit(0)).cast("long").alias("max_invoice_serial"))
        acc = L["accepted_policies"].agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("max_accepted_id"))
        counters = N.stored_counters(L["journals"], self.cfg)
        note = E.latest_credit_note_party(L["journals"], L["invoices"], self.cfg)
        out = col
        for other in (jr, inv, acc, counters, note):
            out = out.withColumn("_k", F.lit(0)).join(_one_row(other), "_k").drop("_k")
        return stored(out)

    @cached_property
    def ranked(self) -> DataFrame:
        """The policies that post, with what others before them have posted."""
        judged = V.judge_rows(self.pending, _per_policy(self.reasons), keep=["element_id", "n_lines", "agent_id"])
        # Numbering reads its rows several times; they are few columns, the others join later.
        sums = running_sums(
            stored(judged.filter(F.col("status") == "SUCCESS").drop("status", "reason")),
            ["position"],
            {"succ_before": F.lit(1), "cn_before": F.col("n_lines"), "obj_before": F.col("n_lines") + 1},
            rank="position",
        )
        return self._with_note_issuer(sums)

    @cached_property
    def posted(self) -> DataFrame:
        """One row per policy that posts, with every id the run gives it."""
        cfg = self.cfg
        self._side_by_side("pending", "offsets")
        self._price_and_link()
        self._side_by_side("ranked", "cost_centers", "netting")
        ctx = self.context.select(
            "policy_number", "policy_id", "customer_id", "premium", "currency", "payment_method", "rate", "payee", "branch_id",
        )
        link = self.link.select(
            "policy_number", F.col("journal_id").alias("premium_journal_id"), F.col("invoice_serial").alias("premium_invoice_serial"),
            F.col("invoice_line").alias("premium_invoice_line"),
        )
        joined = (
            self.ranked.join(_per_policy(ctx), "policy_number")
            .join(_per_policy(link), "policy_number")
            .join(_per_policy(self.cost_centers), "policy_number", "left")
            .join(_per_policy(self.netting.select("policy_number", "netting_invoice")), "policy_number", "left")
            .withColumn("_k", F.lit(0))
            .join(_one_row(self.offsets), "_k")
        )
        receipt_seq = F.col("obj_before") + F.col("n_lines") + 1
        out = joined.select(
            "id", "policy_number", "position", "element_id", "policy_id", "customer_id", "premium", "currency",
            "payment_method", "rate", "payee", "branch_id", "agent_id", "premium_journal_id", "premium_invoice_serial",
            "premium_invoice_line", "cost_center_id", "netting_invoice", "n_lines", "succ_before", "cn_before", "obj_before",
            (F.col("max_collection_id") + F.col("succ_before") + 1).alias("collection_id"),
            (F.col("max_collection_serial") + F.col("succ_before") + 1).alias("collection_serial"),
            (F.col("max_accepted_id") + F.col("succ_before") + 1).alias("accepted_id"),
            (F.col("n_lines") + 1).cast("int").alias("receipt_seq"),
            (F.col("max_journal_id") + receipt_seq).alias("receipt_journal_id"),
            (F.col("max_invoice_serial") + receipt_seq).alias("receipt_invoice_serial"),
            (F.col("rv_counter") + F.col("succ_before") + 1).alias("rv_no"),
            "max_journal_id", "max_invoice_serial", "cn_counter", "has_note", "note_party",
            self._receipt_agent().alias("receipt_agent_id"),
        )
        return stored(out)

    def _with_note_issuer(self, ranked: DataFrame) -> DataFrame:
        """Add ``issuer_agent_id``: the agent of the run's newest credit note at that moment.

        It is the last note of the latest policy at or before this one that has notes.
        That policy is found by an equi-join on the running note count: its
        ``cn_before + n_lines`` equals the policy's own running count.
        """
        if self.cfg.receipt_agent_scope == "policy":
            return ranked
        running = stored(ranked.withColumn("_notes_upto", F.col("cn_before") + F.col("n_lines")))
        issuers = running.filter(F.col("n_lines") > 0).select("_notes_upto", F.col("agent_id").alias("issuer_agent_id"))
        return running.join(issuers, "_notes_upto", "left").drop("_notes_upto")

    def _receipt_agent(self) -> Column:
        """The party of the newest credit-note invoice at that moment, else the customer.

        Credit notes of this run are newer than any in the ledger.
        """
        if self.cfg.receipt_agent_scope == "policy":
            return F.when((F.col("agent_id").isNotNull()) & (F.col("agent_id") != 0), F.col("agent_id")).otherwise(F.col("customer_id"))
        return (
            F.when(F.col("cn_before") + F.col("n_lines") > 0, F.col("issuer_agent_id"))
            .when(F.col("has_note"), F.col("note_party"))
            .otherwise(F.col("customer_id"))
        )

    @cached_property
    def notes(self) -> DataFrame:
        """One row per credit note: a posting commission line of a posting policy."""
        p = self.posted.select(
            "policy_number", "position", "collection_id", "collection_serial", "customer_id", "rate", "currency",
            "payment_method", "agent_id", "cost_center_id", "premium_journal_id", "premium_invoice_serial", "obj_before",
            "cn_before", "max_journal_id", "max_invoice_serial", "cn_counter",
        )
        j = self.posting_amounts.join(_per_policy(p), "policy_number")
        return stored(j.select(
            "*",
            (F.col("max_journal_id") + F.col("obj_before") + F.col("line_no")).alias("journal_id"),
            (F.col("max_invoice_serial") + F.col("obj_before") + F.col("line_no")).alias("invoice_serial"),
            (F.col("cn_counter") + F.col("cn_before") + F.col("line_no")).alias("journal_no"),
            N.reference_text(
                F.lit(self.cfg.credit_note_prefix), ts_literal(self.cfg.as_of), F.col("cn_counter") + F.col("cn_before") + F.col("line_no")
            ).alias("segment_code"),
        ))

    @cached_property
    def settled(self) -> DataFrame:
        """The invoices and journals that owe nothing after the run."""
        return stored(M.settled_records(self.posted, self.installments, self.ledger["journals"], self.cfg))

    @cached_property
    def touched(self) -> dict[str, tuple[list[str], DataFrame]]:
        """For each table with rows that the run changes or removes: the files that hold
        none of them, and the rows of the other files."""
        keys = lambda kind, name: self.settled.filter(F.col("kind") == kind).select(F.col("record_id").alias(name))
        return {
            "invoices": split_files(self.ledger, "invoices", keys("INVOICE", "invoice_serial"), "invoice_serial"),
            "journals": split_files(self.ledger, "journals", keys("JOURNAL", "journal_id"), "journal_id"),
            "staged_policies": split_files(self.ledger, "staged_policies", self.posted, "policy_number"),
        }

    @cached_property
    def requests_fingerprint(self) -> str | None:
        """Tells requested policy numbers from others; None for a run over the pending set."""
        if self._requests is None:
            return None
        return fingerprint(Ledger(self.ledger.spark, frames={"requests": self._requests}), ["requests"])

    @cached_property
    def outcomes(self) -> DataFrame:
        ids = self.posted.select("id", "collection_id", "collection_serial")
        return self.validation.join(ids, "id", "left").select(
            "id", "policy_number", "position", "status", "reason", "collection_id", "collection_serial"
        )
