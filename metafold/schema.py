"""Column names shared by the catalog, the profiles and the exports."""

# The 50 meta-features of a catalog row, in catalog order: general, statistical,
# information, tree and landmark groups.
META_FEATURES = [
    "nr_inst", "nr_attr", "nr_num", "nr_cat", "nr_class", "nr_missing_values",
    "pct_missing_values", "nr_inst_mv", "pct_inst_mv", "nr_attr_mv", "pct_attr_mv",
    "nr_outliers",
    "skewness_mean", "skewness_sd", "kurtosis_mean", "kurtosis_sd", "cor_mean", "cor_sd",
    "cov_mean", "cov_sd", "sparsity_mean", "sparsity_sd", "var_mean", "var_sd",
    "class_prob_mean", "class_prob_std", "class_ent", "attr_ent_mean", "attr_ent_sd",
    "mut_inf_mean", "mut_inf_sd", "eq_num_attr", "ns_ratio",
    "nodes", "leaves", "leaves_branch_mean", "leaves_branch_sd", "nodes_per_attr",
    "leaves_per_class_mean", "leaves_per_class_sd", "var_importance_mean",
    "var_importance_sd",
    "one_nn_mean", "one_nn_sd", "best_node_mean", "best_node_sd", "linear_discr_mean",
    "linear_discr_sd", "naive_bayes_mean", "naive_bayes_sd",
]

# Landmark scores are not computed; profiles store them as 0.
LANDMARK_FEATURES = META_FEATURES[42:]

# The profile export keeps the first 42 meta-features (nr_inst .. var_importance_sd).
EXPORT_FEATURES = META_FEATURES[:42]

# Tables are compared for duplication and similarity on every meta-feature but the two
# type counts, which older profiles computed differently.
SIMILARITY_FEATURES = [c for c in META_FEATURES if c not in ("nr_num", "nr_cat")]

# Catalog bookkeeping columns of the datasets table, before the meta-features.
DATASET_COLUMNS = [
    "schema", "id", "name", "class_column", "train_path", "status", "start_time",
    "end_time", "processed", "budget", "depth", "hashcode",
]

RUN_COLUMNS = [
    "schema", "id", "input_dataset", "output_dataset", "algorithm", "status",
    "start_time", "end_time", "error_message", "hyperparameters", "accuracy", "f1_score",
    "precision", "recall", "neg_log_loss", "roc_auc_score", "host",
]

# The six metrics of a scored run.
RUN_METRICS = ["accuracy", "f1_score", "precision", "recall", "neg_log_loss", "roc_auc_score"]

# Names of the same metrics in the pipeline performance export.
PERFORMANCE_METRICS = {
    "accuracy": "accuracy",
    "f1_score": "f1_score",
    "precision": "precision",
    "recall": "recall",
    "neg_log_loss": "log_loss",
    "roc_auc_score": "roc_auc",
}

# Values recorded for a failed run: five metrics 0 and the log loss 100.
FAILED_RUN_METRICS = {
    "accuracy": 0.0,
    "f1_score": 0.0,
    "precision": 0.0,
    "recall": 0.0,
    "neg_log_loss": 100.0,
    "roc_auc_score": 0.0,
}

DATASET_STATUSES = ["pending", "running", "complete", "skipped"]
RUN_STATUSES = ["running", "errored", "complete"]

# Largest 64-bit integer magnitude; stored profiles cannot hold infinities.
INFINITY_CLAMP = 9223372036854775807.0

# Log loss of a hard wrong label with probabilities clipped at 1e-15: -ln(1e-15).
HARD_LOG_LOSS_PER_ERROR = 34.538776394910684
