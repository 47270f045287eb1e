"""Column roles in the customer tables."""

# Numeric snapshot features, in table order.
NUMERIC_FEATURES = ["age", "credit_score", "tenure_years", "balance", "num_products",
                    "has_card", "is_active", "salary"]
# Numeric columns worth profiling: the features and the label; ids are left out.
PROFILED = NUMERIC_FEATURES + ["churn"]
# Continuous features (not counts or flags).
CONTINUOUS = ["age", "credit_score", "tenure_years", "balance", "salary"]
# Categorical features.
CATEGORICAL = ["gender", "num_products", "has_card", "is_active"]
# Model features: gender as its code, then the numeric features.
MODEL_FEATURES = ["gender_code"] + NUMERIC_FEATURES
LABEL = "churn"
KEY = "customer_id"
# Gender values after trimming and lower-casing; one indicator column each.
GENDERS = ["female", "male", "other"]
