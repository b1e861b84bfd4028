"""Business rules of the retailer, kept in one frozen object.

Every operator takes a ``rules`` argument defaulting to ``DEFAULT_RULES`` so
that a team can change a prefix, a fee code or a threshold in one place.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RetailRules:
    # Invoice-number prefixes: 'C' marks a cancellation, 'A' an adjustment.
    reversal_prefixes: tuple[str, ...] = ("C", "A")
    cancellation_prefix: str = "C"
    adjustment_prefix: str = "A"
    # Stock codes that bill postage, carriage or marketplace fees, not goods.
    fee_codes: tuple[str, ...] = ("C2", "DOT", "POST", "AMAZONFEE")
    # Fee codes whose reversals reach no fact table (AMAZONFEE reversals do).
    unreversible_fee_codes: tuple[str, ...] = ("C2", "DOT", "POST")
    # Text tokens the export uses for a missing value (exact match).
    missing_tokens: tuple[str, ...] = ("", "NA")
    # Text columns in which the missing tokens are read as null.
    token_columns: tuple[str, ...] = ("InvoiceNo", "StockCode", "Description", "InvoiceDate", "Country")
    # Invoice time pattern of the export: M/d/yyyy H:mm.
    invoice_time_regex: str = r"\A\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"
    invoice_time_pattern: str = "M/d/yyyy H:mm"
    # Customer-key labels for a missing id: sales use 'Unknown', fees and
    # cancellations 'nan'.
    unknown_customer: str = "Unknown"
    missing_customer_text: str = "nan"
    # Transaction type labels, in fact-table order.
    sale: str = "Sale"
    fee: str = "Fee"
    cancellation: str = "Cancellation"
    # Line-level thresholds.
    bulk_quantity: int = 5000
    iqr_k: float = 1.5
    # Quality score weights and grade ladder (lowest bound first is checked last).
    quality_weights: tuple[tuple[str, float], ...] = (
        ("completeness", 0.35),
        ("uniqueness", 0.25),
        ("consistency", 0.20),
        ("validity", 0.20),
    )
    quality_grades: tuple[tuple[float, str], ...] = (
        (90.0, "EXCELENTE"),
        (80.0, "BOM"),
        (70.0, "REGULAR"),
    )
    quality_fallback_grade: str = "NECESSITA MELHORIAS"
    # Run-log vocabulary.
    status_success: str = "sucesso"
    status_failure: str = "falha"
    stages: tuple[str, ...] = ("bronze", "silver", "gold", "load")
    # Precision used for exact money sums: a price is read as decimal(20, 6).
    price_precision: int = 24
    price_scale: int = 6
    # Warehouse country used for an unknown country.
    unknown_country: str = "Desconhecido"


DEFAULT_RULES = RetailRules()
