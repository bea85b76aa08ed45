"""Properties over generated rows: text survives CSV, cleaning is idempotent, results ignore layout."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storefront import schemas
from storefront.operators import etl, reports
from storefront.sources import files
from tests import fixtures

TEXT = st.one_of(st.none(), st.text(alphabet=string.ascii_letters + " ,\"'\n;éß漢", max_size=12))
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.integers(-5, 2**40), TEXT, TEXT, TEXT), min_size=1, max_size=25))
def test_csv_round_trip_keeps_any_text(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    df = fixtures.products(spark, rows)
    files.write_csv(df, f"{path}/p")
    back = files.read_csv(spark, f"{path}/p", schemas.PRODUCTS)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


PURCHASE = st.tuples(
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64), st.sampled_from([0.0, -1.0, 9.99])),
    st.one_of(st.none(), st.integers(-2, 12)),
    st.sampled_from(["2024-03-01 10:00:00", "2024-03-01T10:00:00", "junk", ""]),
)


@SETTINGS
@given(st.lists(PURCHASE, min_size=1, max_size=40))
def test_cleaning_is_idempotent_and_layout_free(spark, rows):
    typed = etl.type_transactions(fixtures.purchase_log(spark, rows))
    once = etl.clean_transactions(typed)
    assert sorted(etl.clean_transactions(once).collect(), key=repr) == sorted(once.collect(), key=repr)
    catalogue = fixtures.products(spark, [(i, f"c{i % 2}", f"n{i}", None) for i in range(1, 6)] + [(2, "c0", "n2", None)])
    a = reports.revenue_by_category(once, catalogue).collect()
    b = reports.revenue_by_category(once.repartition(3), catalogue).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)
