"""A small hand-made set of sources with the awkward cases the reports must handle.

All names, ids and amounts are made up for the tests.  Restaurants 1 and 2
share a name, 1 and 5 share a cuisine and 7 has no orders; users 1 and 2 are
namesakes, 4 has no state and 6 has no orders; orders 13 to 17 are dirty.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq

RESTAURANTS = [
    (1, "Casa Azul", "Pizza"),
    (2, "Casa Azul", "Japonesa"),
    (3, "Horta", "Saudável"),
    (4, "Brasa", "Carnes"),
    (5, "Forno", "Pizza"),
    (6, "Quiosque", "Padaria"),
    (7, "Vazio", "Vegana"),
]

USERS = [
    (1, "Lia Prado", "SP", "2025-01-01 08:00:00"),
    (2, "Lia Prado", "SP", "2025-01-02 08:00:00"),
    (3, "Rui Melo", "RJ", "2025-01-03 23:59:59"),
    (4, "Téo Luz", None, "2025-01-04 00:00:00"),
    (5, "Bia Reis", "MG", "2025-01-05 08:00:00"),
    (6, "Ivo Paz", "BA", "2025-01-06 08:00:00"),
]

NAN = float("nan")

ORDERS = [
    (1, 1, 1, "2026-02-02 10:00:00", 30.00, "Entregue"),
    (2, 2, 2, "2026-02-02 23:59:59", 70.00, "Entregue"),
    (3, 1, 4, "2026-02-04 12:00:00", 100.00, "Entregue"),
    (4, 1, 5, "2026-02-05 12:00:00", 60.00, "Entregue"),
    (5, 2, 3, "2026-02-06 12:00:00", 15.00, "Entregue"),
    (6, 2, 3, "2026-02-06 13:00:00", 15.01, "Entregue"),
    (7, 1, 6, "2026-02-07 12:00:00", 20.00, "Entregue"),
    (8, 3, 4, "2026-02-10 12:00:00", 1200.00, "Entregue"),
    (9, 3, 4, "2026-03-01 00:00:00", 40.00, "Cancelado"),
    (10, 4, 5, "2026-03-02 12:00:00", 25.00, "Entregue"),
    (11, 5, 1, "2025-02-14 12:00:00", 50.00, "Em Rota"),
    (12, 5, 1, "2025-12-31 23:59:59", 45.00, "Cancelado"),
    (13, 1, 1, "2026-03-03 12:00:00", None, "Entregue"),
    (14, 2, 1, "2026-03-03 12:00:00", -5.00, "Entregue"),
    (15, 1, 1, "not-a-date", 0.0, "Entregue"),
    (16, 2, 1, "2026-03-04 12:00:00", NAN, "Entregue"),
    (17, 2, 1, "2026-03-04 12:00:00", None, "Entregue"),
]

FEED = []


def _table(rows, names, types):
    cols = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.table({n: pa.array(list(c), type=t) for n, c, t in zip(names, cols, types)})


def write_sources(folder, orders=ORDERS, users=USERS, restaurants=RESTAURANTS):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(
        _table(restaurants, ["id_restaurante", "nome", "tipo_culinaria"], [pa.int64(), pa.string(), pa.string()]),
        os.path.join(folder, "restaurantes.parquet"),
    )
    pq.write_table(
        _table(users, ["id_usuario", "nome", "estado", "data_cadastro"], [pa.int64(), pa.string(), pa.string(), pa.string()]),
        os.path.join(folder, "usuarios.parquet"),
    )
    pq.write_table(
        _table(
            orders,
            ["id_pedido", "id_usuario", "id_restaurante", "data_pedido", "valor_total", "status"],
            [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.string()],
        ),
        os.path.join(folder, "pedidos.parquet"),
    )
    return folder
