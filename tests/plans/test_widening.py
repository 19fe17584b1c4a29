import pytest

from rooftree.operators.evolve import SchemaChangeError
from rooftree.plans.warehouse.widening import widen
from rooftree.schemas import CONTROL_MAP, INT, RENTAL_STAGING, build_schema
from tests.builders import frame, staged, table


def control_rows(spark, *rows):
    return frame(spark, CONTROL_MAP.toDDL(), rows)


def test_rejects_re_adding_column_with_different_type(spark, store):
    with pytest.raises(SchemaChangeError, match="Phone"):
        widen(
            store,
            {"agency": build_schema(Phone=INT)},
            control_rows(spark),
            RENTAL_STAGING.names,
        )
