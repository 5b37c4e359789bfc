"""The command line runs a query and a refresh with SQL over its result."""

import os

from tillbook.__main__ import main


def test_query_refresh_and_sql(spark, data_root, scratch, capsys):
    data = os.path.join(data_root, "sf0.001")
    main(["query", "profile_shape", data])
    assert "InvoiceNo" in capsys.readouterr().out
    warehouse = os.path.join(scratch, "wh")
    main(["refresh", data, warehouse, "2024-01-01T02:00:00"])
    assert "fact_sales" in capsys.readouterr().out
    main(["sql", warehouse, "SELECT count(*) AS n FROM dim_products"])
    out = capsys.readouterr().out
    assert "| n" in out or "|n" in out
