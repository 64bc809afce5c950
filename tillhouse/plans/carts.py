"""Job that builds the user cart mart."""

from tillhouse.models.carts import read_carts, read_users, summarize_user_carts
from tillhouse.operators.joins import union_all
from tillhouse.plans.build import MART_SCHEMA
from tillhouse.plans.load import parse_all_files
from tillhouse.session import map_concurrently
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.lines import FILE_KEY
from tillhouse.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantine.user_and_cart_lines"


def build_user_carts(
    zone: LandingZone, warehouse: Warehouse, schema: str = MART_SCHEMA
) -> None:
    """Rebuild ``mart_user_carts`` from all landed and archived files, listing invalid lines in ``QUARANTINE_TABLE``."""
    zone.finish_deliveries()
    readers = {"users": read_users, "carts": read_carts}
    with warehouse.release("build the user cart mart") as txn:
        parsed_dfs = map_concurrently(
            zone.spark,
            lambda entity: parse_all_files(
                zone, txn, entity, readers[entity], txn.workspace
            ),
            readers,
        )
        invalid_lines = union_all(
            df.where("NOT is_usable").select(*FILE_KEY, "line_number")
            for df in parsed_dfs
        )
        txn.replace_all(
            {
                f"{schema}.mart_user_carts": summarize_user_carts(*parsed_dfs),
                QUARANTINE_TABLE: invalid_lines,
            }
        )
