"""Shared SQL fragments for the reports' DuckDB cross-checks.

Each report module keeps its own SQL constant beside its code; these
fragments define the valid, de-duplicated orders they all start from, over
views named after the sources (``pedidos``, ``usuarios``, ``restaurantes``,
``status_pedidos``).
"""

# Valid order rows, identical rows once, amount in exact cents, time parsed.
VALID_ORDERS_SQL = """
WITH v AS (
    SELECT DISTINCT id_pedido, id_usuario, id_restaurante, data_pedido, valor_total, status
    FROM pedidos
    WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0
),
f AS (
    SELECT id_pedido AS pedido_id,
           id_usuario AS usuario_id,
           id_restaurante AS restaurante_id,
           CAST(valor_total AS DECIMAL(18,2)) AS valor_total,
           CAST(CAST(valor_total AS DECIMAL(18,2)) * 100 AS BIGINT) AS cents,
           status,
           strptime(data_pedido, '%Y-%m-%d %H:%M:%S') AS data_pedido,
           CAST(strptime(data_pedido, '%Y-%m-%d %H:%M:%S') AS DATE) AS tempo_id
    FROM v
)
"""

# Rounded mean in cents of a positive amount, as exact decimal.
ROUNDED_MEAN_SQL = "CAST(((2 * SUM(cents) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(18,2))"
