"""Declared schemas of the four raw inputs and of the layers built from them.

Column names are the business's data contract and stay in Portuguese:
pedido = order, usuario = user, restaurante = restaurant, nome = name,
estado = state, tipo_culinaria = cuisine, valor_total = order amount.
"""

from pyspark.sql import types as T

RESTAURANTS = T.StructType(
    [
        T.StructField("id_restaurante", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("tipo_culinaria", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("id_usuario", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("data_cadastro", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("id_pedido", T.LongType()),
        T.StructField("id_usuario", T.LongType()),
        T.StructField("id_restaurante", T.LongType()),
        T.StructField("data_pedido", T.StringType()),
        T.StructField("valor_total", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

STATUS_FEED = T.StructType(
    [
        T.StructField("id_evento", T.LongType()),
        T.StructField("id_pedido", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("registrado_em", T.TimestampNTZType()),
        T.StructField("recebido_em", T.TimestampNTZType()),
        T.StructField("observacao", T.StringType()),
    ]
)

# Raw layer: cleaned orders and parsed sign-ups.
RAW_ORDERS = T.StructType(
    [
        T.StructField("id_pedido", T.LongType()),
        T.StructField("id_usuario", T.LongType()),
        T.StructField("id_restaurante", T.LongType()),
        T.StructField("data_pedido", T.TimestampNTZType()),
        T.StructField("valor_total", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

RAW_USERS = T.StructType(
    [
        T.StructField("id_usuario", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("data_cadastro", T.TimestampNTZType()),
    ]
)

# Source name -> (file stem, schema).
SOURCES = {
    "restaurantes": RESTAURANTS,
    "usuarios": USERS,
    "pedidos": ORDERS,
    "status_pedidos": STATUS_FEED,
}
