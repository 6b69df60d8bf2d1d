"""A tiny hand-made warehouse with known answers (all rows are made up for the tests).

as_of is 2024-03-10; an empty field is NULL; the role map is (HUB1_LEAD, 1).
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderline.sources.schemas import EMPLOYEE_ROLE_MAP, RAW_CUSTOMERS, RAW_EMPLOYEES, RAW_EVENTS, RAW_INVENTORY, RAW_ORDERS

AS_OF = dt.date(2024, 3, 10)
NOW = dt.datetime(2024, 3, 10)

CUSTOMERS = """customer_id,customer_name,email,phone,city,state,segment,registration_date
1,Ada,a@example.com,9000000001,Alton,North,retail,28-01-2024
1,Ada,a@example.com,9000000001,Alton,North,corporate,03-02-2024
2,"Bo, Ltd",,9000000002,Brent,South,retail,05-01-2024
"""
EMPLOYEES = """employee_id,name,role,shift_start,shift_end,hub_id,join_date,status
10,Cy,picker,01-03-2024 08:00,01-03-2024 16:00,1,01-01-2023,active
11,Di,packer,01-03-2024 08:59,01-03-2024 09:01,2,01-01-2023,active
12,Ed,checker,01-03-2024 09:00,01-03-2024 09:30,2,01-01-2023,inactive
"""
ORDERS = """order_id,customer_id,order_date,promised_ship_date,order_value,item_count,order_channel,priority_flag,status
100,1,01-03-2024,03-03-2024,50.00,1,web,0,shipped
101,2,01-03-2024,02-03-2024,20.00,2,app,1,shipped
102,9,05-03-2024,12-03-2024,0.00,1,web,0,open
103,1,06-03-2024,10-03-2024,10.00,1,web,0,open
104,1,01-03-2024,04-03-2024,10.00,1,web,0,open
104,1,02-03-2024,04-03-2024,10.00,0,web,0,open
105,2,05-03-2024,04-03-2024,10.00,1,app,0,open
"""
INVENTORY = """inventory_id,sku_id,sku_name,category,on_hand_qty,reserved_qty,reorder_level,last_restock_date,warehouse_id
103,1,bolt,parts,5,9,2,01-03-2024,1
201,2,nut,parts,1,8,2,01-02-2024,1
202,2,nut,parts,8,8,2,01-03-2024,1
203,2,nut,parts,7,0,2,01-03-2024,2
204,3,cog,parts,-1,0,2,01-03-2024,1
"""
EVENTS = """event_id,order_id,employee_id,event_type,event_time,remarks
1,100,10,pick,2024-03-01 09:05:00,
2,100,10,pack,2024-03-01 09:40:00,
3,100,11,qc,2024-03-01 11:00:00,
4,100,11,ship,2024-03-02 09:00:00,older duplicate
4,100,11,ship,2024-03-03 00:00:00,exactly on the promise
5,101,10,pick,2024-02-29 23:00:00,before the order
6,101,10,pack,2024-03-01 10:00:00,
7,101,99,qc_failed,2024-03-01 12:00:00,unknown employee
8,101,11,ship,2024-03-02 10:00:00,promised day but after midnight
9,102,10,pick,2024-03-05 09:00:00,unknown customer
10,103,10,PICK,2024-03-06 09:00:00,wrong case
"""
ROLE_MAP = "role_name,hub_id\nHUB1_LEAD,1\n"


def _value(text: str, kind: T.DataType):
    if text == "":
        return None
    if isinstance(kind, T.LongType):
        return int(text)
    if isinstance(kind, T.DecimalType):
        return decimal.Decimal(text)
    if isinstance(kind, T.DateType):
        return dt.datetime.strptime(text, "%d-%m-%Y").date()
    if isinstance(kind, T.TimestampNTZType):
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return text


def frame(spark: SparkSession, text: str, schema: T.StructType) -> DataFrame:
    reader = csv.reader(io.StringIO(text))
    header = next(reader)
    assert header == schema.fieldNames()
    rows = [tuple(_value(v, f.dataType) for v, f in zip(row, schema.fields)) for row in reader]
    return spark.createDataFrame(rows, schema)


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "customers": frame(spark, CUSTOMERS, RAW_CUSTOMERS),
        "employees": frame(spark, EMPLOYEES, RAW_EMPLOYEES),
        "orders": frame(spark, ORDERS, RAW_ORDERS),
        "inventory": frame(spark, INVENTORY, RAW_INVENTORY),
        "events": frame(spark, EVENTS, RAW_EVENTS),
        "role_map": frame(spark, ROLE_MAP, EMPLOYEE_ROLE_MAP),
    }
