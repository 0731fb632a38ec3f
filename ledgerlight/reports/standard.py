"""The set of five reports and two chart tables that every run produces."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.functions.keys import payment_state
from ledgerlight.functions.products import named_products
from ledgerlight.model import dimensions, facts
from ledgerlight.model.star import StarModel
from ledgerlight.reports import distribution, rankings
from ledgerlight.schema import AMOUNT, ARRIVAL_COLUMNS, PRODUCT_SLOTS, STAGING_SCHEMA
from ledgerlight.storage.scratch import materialize

# Staging columns required by the standard reports.
_REPORTED_COLUMNS = (
    *ARRIVAL_COLUMNS,
    AMOUNT,
    "number_of_payments",
    "program_year",
    "manufacturer_id",
    "manufacturer_name",
    "covered_recipient_profile_id",
    "teaching_hospital_id",
    "covered_recipient_specialty_1",
    "recipient_state",
    "nature_of_payment",
    *(
        f"{field}_{slot}"
        for slot in PRODUCT_SLOTS
        for field in ("product_name", "product_type")
    ),
)


@dataclass(frozen=True)
class StandardReports:
    """Inputs to the standard reports. ``baskets`` holds payments with a ``products`` array of their named products."""

    payments: DataFrame
    baskets: DataFrame
    manufacturers: DataFrame
    recipients: DataFrame

    @classmethod
    def from_model(
        cls, model: StarModel, staging: DataFrame | None = None
    ) -> "StandardReports":
        """Build the report inputs from existing star schema tables.

        If the model's source ``staging`` table is provided, each payment's products are read from it to avoid joining
        the two largest tables.
        """
        if staging is not None:
            payments_with_products = facts.payments(staging, named_products())
        else:
            named_product_rows = model.payment_product.dropna(subset=["product_name"])
            products = F.collect_list(F.struct("product_name", "product_type")).alias(
                "products"
            )
            payments_with_products = model.payment.join(
                named_product_rows.groupBy("record_id").agg(products), "record_id"
            )
        return cls(
            model.payment, payments_with_products, model.manufacturer, model.recipient
        )

    @classmethod
    def from_staging(cls, staging: DataFrame) -> "StandardReports":
        """Build the report inputs from staging without building the model. Payments include a ``state`` column.

        The required columns are materialized once for all reports; the remaining staging columns are null.
        """
        staging = materialize(staging.select(*_REPORTED_COLUMNS)).to(STAGING_SCHEMA)
        payments = facts.payments(staging, payment_state(), named_products())
        return cls(
            payments,
            payments,
            dimensions.manufacturers(staging),
            dimensions.recipients(staging),
        )

    def reports(self, by: Sequence[str] = ()) -> dict[str, DataFrame]:
        """Return the five reports keyed by name, computed per group if ``by`` is given."""
        manufacturer_totals = dimensions.accounts(self.manufacturers, self.payments, by)
        recipient_totals = dimensions.accounts(self.recipients, self.payments, by)
        return {
            "top_manufacturers": rankings.top_manufacturers(manufacturer_totals, by=by),
            "payment_by_nature": rankings.payment_by_nature(self.payments, by=by),
            "payment_concentration": distribution.payment_concentration(
                self.payments, by=by
            ),
            "top_products": rankings.top_products(self.baskets, by=by),
            "top_specialties": rankings.top_specialties(recipient_totals, by=by),
        }
