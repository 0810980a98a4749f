"""Schemas of the raw inputs, the stored layers and the GPS messages."""

from __future__ import annotations

from pyspark.sql import types as T

# Sales as landed from the CSV export: every column as delivered, with the
# amount and the sale date still text.
SALE_ROWS = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)

# Customer master as landed from JSON Lines.
CUSTOMER_RECORDS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("tenure_months", T.LongType()),
    ]
)

# Truck telemetry: one row per XML event, every field kept as text.
TELEMETRY_FIELDS = [
    "event_id",
    "truck_id",
    "zone",
    "status",
    "speed",
    "tons",
    "yard_capacity",
    "ts",
]
TRUCK_EVENTS = T.StructType([T.StructField(name, T.StringType()) for name in TELEMETRY_FIELDS])

# Raw XML telemetry files: one whole document per row.
TELEMETRY_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Message broker records, with the column names of Spark's Kafka source.
BROKER_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# A captured topic stored as a table uses ``msg_``-prefixed names.
CAPTURED_TOPIC_NAMES = {
    "msg_key": "key",
    "msg_value": "value",
    "msg_topic": "topic",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_time": "timestamp",
}

# Declared fields of a GPS message payload (a JSON object).
GPS_PAYLOAD = T.StructType(
    [
        T.StructField("truck_id", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("zone", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("tons", T.DoubleType()),
        T.StructField("yard_capacity", T.IntegerType()),
        T.StructField("trip_minutes", T.IntegerType()),
    ]
)

# Column names used by the Spanish-language exports of the same sources.
# Ingestion accepts them through these maps so that such files load as is.
SPANISH_SALES_COLUMNS = {
    "id_venta": "sale_id",
    "id_cliente": "customer_id",
    "id_producto": "product_id",
    "cantidad": "quantity",
    "precio_unitario": "unit_price",
    "descuento": "discount",
    "fecha": "sale_date",
    "canal": "channel",
    "tienda": "store",
    "pais": "country",
    "monto": "amount",
}
SPANISH_CUSTOMER_COLUMNS = {
    "id_cliente": "customer_id",
    "segmento": "segment",
    "ciudad": "city",
    "antiguedad_meses": "tenure_months",
}
SPANISH_TELEMETRY_COLUMNS = {
    "id_evento": "event_id",
    "id_camion": "truck_id",
    "zona": "zone",
    "estado": "status",
    "velocidad": "speed",
    "toneladas": "tons",
    "capacidad_patio": "yard_capacity",
    "timestamp": "ts",
    "tiempo_viaje_minutos": "trip_minutes",
}

# Output columns of the fleet KPIs, batch or streaming.
KPI_COLUMNS = [
    "window_start",
    "window_end",
    "zone",
    "active_trucks",
    "total_tons",
    "avg_speed",
    "avg_yard_capacity",
    "avg_trip_minutes",
    "events",
    "delay_alerts",
]
