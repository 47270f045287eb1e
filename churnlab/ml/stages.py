"""Custom pipeline stages.

``Standardizer`` z-scores columns with the mean and the population standard
deviation (divide by n) learned from the fitting rows, using scale 1 for a
constant column. MLlib's ``StandardScaler`` divides by the sample deviation and
works on vectors; this stage works on plain columns, so the code it produces is
an ordinary projection. Fitted values are JSON parameters, so a pipeline holding
the stage saves and loads with the standard ML persistence.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _StandardizerParams(HasInputCols, HasOutputCols):
    pass


class Standardizer(Estimator, _StandardizerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(f"`{c}`").cast("double")
            aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}"),
                     F.min(v).alias(f"a{i}"), F.max(v).alias(f"b{i}")]
        row = dataset.agg(*aggs).first()
        means, scales = [], []
        for i in range(len(cols)):
            mean = row[f"m{i}"]
            if mean is None:
                raise ValueError(f"column {cols[i]} has no values to standardize")
            constant = row[f"a{i}"] == row[f"b{i}"]
            means.append(float(mean))
            scales.append(1.0 if constant or not row[f"s{i}"] else float(row[f"s{i}"]))
        model = StandardizerModel(inputCols=cols, outputCols=self.getOutputCols(),
                                  means=means, scales=scales)
        return self._copyValues(model)


class StandardizerModel(Model, _StandardizerParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "fitted column means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted population standard deviations",
                   TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ins, outs = self.getInputCols(), self.getOutputCols()
        m, s = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        return dataset.withColumns({
            o: (F.col(f"`{i}`").cast("double") - F.lit(mu)) / F.lit(sd)
            for i, o, mu, sd in zip(ins, outs, m, s)})
