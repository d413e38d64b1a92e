"""Declared schemas and fixed column orders.

Every source is read with one of these schemas, never by inference, so that
extra columns are ignored and a type drift fails loudly.
"""

from pyspark.sql import types as T

# Raw sensor export, one row per reading.
READING_COLUMNS = [
    "udi", "product_id", "type", "air_temperature_k", "process_temperature_k",
    "rotational_speed_rpm", "torque_nm", "tool_wear_min", "machine_failure",
    "twf", "hdf", "pwf", "osf", "rnf",
]
READINGS = T.StructType([
    T.StructField("udi", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("air_temperature_k", T.DoubleType()),
    T.StructField("process_temperature_k", T.DoubleType()),
    T.StructField("rotational_speed_rpm", T.LongType()),
    T.StructField("torque_nm", T.DoubleType()),
    T.StructField("tool_wear_min", T.LongType()),
    T.StructField("machine_failure", T.IntegerType()),
    T.StructField("twf", T.IntegerType()),
    T.StructField("hdf", T.IntegerType()),
    T.StructField("pwf", T.IntegerType()),
    T.StructField("osf", T.IntegerType()),
    T.StructField("rnf", T.IntegerType()),
])
# The five sensor columns a reading needs to be scored, in kelvin units.
SENSORS_K = ["air_temperature_k", "process_temperature_k", "rotational_speed_rpm", "torque_nm", "tool_wear_min"]
# The nine columns the model side uses; the five failure-mode flags are not used.
USED_READING_COLUMNS = READING_COLUMNS[:9]

# Prediction log: one row per scored reading, written by the stream scorer
# (all twelve fields) and by batch scoring (time, probability, five sensors).
LOG_COLUMNS = [
    "timestamp_utc", "machine_id", "product_id", "type", "air_temperature_c",
    "process_temperature_c", "rotational_speed_rpm", "torque_nm", "tool_wear_min",
    "failure_target", "ml_failure_probability", "ml_prediction_lead",
]
LOG = T.StructType([
    T.StructField("timestamp_utc", T.TimestampType()),
    T.StructField("machine_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("air_temperature_c", T.DoubleType()),
    T.StructField("process_temperature_c", T.DoubleType()),
    T.StructField("rotational_speed_rpm", T.LongType()),
    T.StructField("torque_nm", T.DoubleType()),
    T.StructField("tool_wear_min", T.LongType()),
    T.StructField("failure_target", T.IntegerType()),
    T.StructField("ml_failure_probability", T.DoubleType()),
    T.StructField("ml_prediction_lead", T.IntegerType()),
])
# Sensor fields of a log row / telemetry message, in Celsius units.
SENSORS_C = ["air_temperature_c", "process_temperature_c", "rotational_speed_rpm", "torque_nm", "tool_wear_min"]

# Telemetry as landed from the broker: id, broker time and the raw JSON body.
TELEMETRY = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])
# Fields of a telemetry message body. The time stays text so that its format
# can be validated; integers are integers, so a quoted number does not parse.
MESSAGE_BODY = T.StructType([
    T.StructField("timestamp_utc", T.StringType()),
    T.StructField("machine_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("air_temperature_c", T.DoubleType()),
    T.StructField("process_temperature_c", T.DoubleType()),
    T.StructField("rotational_speed_rpm", T.LongType()),
    T.StructField("torque_nm", T.DoubleType()),
    T.StructField("tool_wear_min", T.LongType()),
    T.StructField("failure_target", T.IntegerType()),
    T.StructField("ml_failure_probability", T.DoubleType()),
    T.StructField("ml_prediction_lead", T.IntegerType()),
])

# Dashboard callback invocations.
REFRESHES = T.StructType([
    T.StructField("refresh_id", T.LongType()),
    T.StructField("refresh_time", T.TimestampType()),
    T.StructField("triggered_id", T.StringType()),
    T.StructField("n_clicks", T.IntegerType()),
    T.StructField("n_intervals", T.LongType()),
])

# A boosted-tree ensemble as a node table: a row goes left when its feature
# value <= threshold; log-odds = 2 * sum(tree_weight * reached leaf_value).
TREE_NODE_COLUMNS = [
    "tree_id", "tree_weight", "node_id", "feature_index", "threshold",
    "left_child", "right_child", "leaf_value", "cover",
]
TREE_NODES = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("tree_weight", T.DoubleType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature_index", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("leaf_value", T.DoubleType()),
    T.StructField("cover", T.DoubleType()),
])

# The model's eight features. The order is part of the model: trees refer to
# features by position.
FEATURES = [
    "air_temperature_c", "process_temperature_c", "temperature_differential_c",
    "rotational_speed_rpm", "torque_nm", "tool_wear_min",
    "is_high_speed_anomalous", "is_critical_wear_risk",
]
# Display labels of the eight features, in model order.
FEATURE_LABELS = ["Air Temp", "Proc Temp", "Temp Diff", "RPM", "Torque", "Tool Wear", "High RPM", "High Tool Wear"]
# The six features computed from sensors (the two flags are never missing).
SENSOR_FEATURES = FEATURES[:6]
