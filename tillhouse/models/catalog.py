"""Model catalog: definitions, dependencies and selectors."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tillhouse.models import intermediate, marts
from tillhouse.models.staging import CUSTOMER_STAGING, ORDER_STAGING, PRODUCT_STAGING
from tillhouse.operators.joins import Lookup, lookup
from tillhouse.settings import ModelSettings
from tillhouse.sources.tables import RawTables
from tillhouse.sources.warehouse import UNPARTITIONED, TableLayout


@dataclass(frozen=True)
class Model:
    """A model definition. Marts are materialized as tables; the other layers are views.

    ``inputs`` names the arguments of ``build``: raw tables, other models, ``settings`` or
    ``revenue_statuses``. ``follows`` names models whose logic is reused without reading their
    rows. ``amount`` is the dollar column whose total is reported after a build. ``joins`` marks models
    that join dimensions to the order lines; their ``build`` also takes a ``lookup`` join function.
    """

    name: str
    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    follows: tuple[str, ...] = ()
    layout: TableLayout = UNPARTITIONED
    amount: str | None = None
    joins: bool = False

    @property
    def is_table(self) -> bool:
        return self.layer == "marts"


# Listed in topological order: each model comes after its dependencies.
MODELS = (
    Model("stg_orders", "staging", ORDER_STAGING.stage, ("raw_orders",)),
    Model("stg_products", "staging", PRODUCT_STAGING.stage, ("raw_products",)),
    Model("stg_customers", "staging", CUSTOMER_STAGING.stage, ("raw_customers",)),
    Model(
        "int_order_lines_enriched",
        "intermediate",
        intermediate.enriched_lines,
        ("stg_orders", "stg_products"),
        joins=True,
    ),
    Model(
        "int_customer_orders",
        "intermediate",
        intermediate.customer_orders,
        ("stg_orders",),
    ),
    Model(
        "int_customer_activity",
        "intermediate",
        intermediate.customer_activity,
        ("stg_orders", "settings"),
    ),
    Model(
        "mart_orders",
        "marts",
        marts.orders,
        ("stg_orders", "stg_customers", "stg_products"),
        layout=marts.BY_ORDER_MONTH,
        amount="total_order_dollars",
        joins=True,
    ),
    Model(
        "mart_order_lines",
        "marts",
        marts.order_lines,
        ("int_order_lines_enriched",),
        layout=marts.BY_ORDER_MONTH,
        amount="total_line_dollars",
    ),
    Model(
        "mart_customers",
        "marts",
        marts.customers,
        ("stg_customers", "int_customer_orders", "settings"),
        follows=("int_customer_activity",),
        amount="lifetime_total_dollars",
    ),
    Model(
        "mart_revenue_daily",
        "marts",
        marts.revenue_daily,
        ("stg_orders", "revenue_statuses"),
        amount="gross_revenue_dollars",
    ),
    Model(
        "mart_customer_churn_monthly",
        "marts",
        marts.churn_monthly,
        ("int_customer_activity",),
    ),
)
MARTS = tuple(model for model in MODELS if model.is_table)
MODEL_BY_NAME = {model.name: model for model in MODELS}
RAW_TABLES = tuple(f"raw_{entity}" for entity in RawTables._fields)
STORED_TABLES = (*RAW_TABLES, *(mart.name for mart in MARTS))


@dataclass(frozen=True)
class Models:
    """Raw tables and their downstream models as lazy DataFrames, looked up by name."""

    raw: RawTables
    settings: ModelSettings
    stored: Mapping[str, DataFrame] = field(default_factory=dict)
    lookup: Lookup = lookup

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.stored:
            return self.stored[name]
        if name in RAW_TABLES:
            return getattr(self.raw, name.removeprefix("raw_"))
        parameters = {
            "settings": self.settings,
            "revenue_statuses": self.settings.revenue_statuses,
        }
        model = MODEL_BY_NAME[name]
        inputs = (
            parameters[key] if key in parameters else self[key] for key in model.inputs
        )
        return (
            model.build(*inputs, lookup=self.lookup)
            if model.joins
            else model.build(*inputs)
        )

    def using(self, **stored: DataFrame) -> "Models":
        """Return a copy that overrides the named models with the given DataFrames, including as downstream inputs."""
        return replace(self, stored={**self.stored, **stored})


def get_upstream_models(model: Model) -> set[str]:
    """Return the names of all models that ``model`` depends on, directly or transitively."""
    parents = [
        MODEL_BY_NAME[name]
        for name in (*model.inputs, *model.follows)
        if name in MODEL_BY_NAME
    ]
    return {
        name
        for parent in parents
        for name in (parent.name, *get_upstream_models(parent))
    }


def select_models(selectors: Iterable[str]) -> tuple[Model, ...]:
    """Return the models matching the selectors, in dependency order.

    A selector is a model or layer name. ``name+`` adds all downstream models and ``+name`` all upstream models.
    """
    selected: set[str] = set()
    for selector in selectors:
        matched = {
            model.name
            for model in MODELS
            if selector.strip("+") in (model.name, model.layer)
        }
        if not matched:
            raise ValueError(f"{selector!r} is neither a model nor a layer")
        selected |= matched
        if selector.endswith("+"):
            selected |= {
                model.name for model in MODELS if get_upstream_models(model) & matched
            }
        if selector.startswith("+"):
            selected |= {
                parent
                for name in matched
                for parent in get_upstream_models(MODEL_BY_NAME[name])
            }
    return tuple(model for model in MODELS if model.name in selected)
