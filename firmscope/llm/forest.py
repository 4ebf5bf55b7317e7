"""A random forest trained with MLlib and evaluated as a plain SQL expression."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from firmscope.storage.scratch import create_scratch_dir


@dataclass(frozen=True)
class Forest:
    """A forest stored as parallel node lists. A leaf's ``left`` and ``right`` point to itself."""

    depth: int
    roots: list[int]
    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    positive_share: list[float]

    @classmethod
    def constant(cls, probability: float) -> "Forest":
        """Create a single-leaf forest that always predicts ``probability``."""
        return cls(1, [0], [0], [0.0], [0], [0], [probability])

    def probability(self, features_col: str) -> Column:
        """Score an ``array<double>`` column as the mean positive-class probability across trees."""
        feature, threshold, left, right, probs = map(
            _to_sql_array,
            (self.feature, self.threshold, self.left, self.right, self.positive_share),
        )
        next_node = f"IF({features_col}[{feature}[node]] <= {threshold}[node], {left}[node], {right}[node])"
        leaf = f"reduce(sequence(1, {self.depth}), root, (node, level) -> {next_node})"
        total = f"reduce({_to_sql_array(self.roots)}, 0D, (total, root) -> total + {probs}[{leaf}])"
        return expr(total) / len(self.roots)


def train_forest(examples: DataFrame, trees: int, depth: int) -> Forest:
    """Train a forest on ``features`` and a boolean ``label``. Both classes must be present."""
    spark = examples.sparkSession
    vectors = array_to_vector("features").alias("features")
    train_df = examples.select(vectors, col("label").cast("int"))
    classifier = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1)
    path = f"{create_scratch_dir(spark)}/forest"
    classifier.setFeatureSubsetStrategy("onethird").fit(train_df).save(path)
    node_rows = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    nodes = sorted(node_rows, key=lambda node: (node.treeID, node.id))
    node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
    return Forest(
        depth=depth,
        roots=[i for i, node in enumerate(nodes) if node.id == 0],
        feature=[max(node.split.featureIndex, 0) for node in nodes],
        threshold=[
            (node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes
        ],
        left=[
            node_index.get((node.treeID, node.leftChild), i)
            for i, node in enumerate(nodes)
        ],
        right=[
            node_index.get((node.treeID, node.rightChild), i)
            for i, node in enumerate(nodes)
        ],
        positive_share=[
            node.impurityStats[1] / (sum(node.impurityStats) or 1) for node in nodes
        ],
    )


def _to_sql_array(values: list[int] | list[float]) -> str:
    literals = (
        f"{value!r}D" if isinstance(value, float) else str(value) for value in values
    )
    return f"array({', '.join(literals)})"
