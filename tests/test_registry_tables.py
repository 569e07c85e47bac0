from vulnlake.plans import images


def test_every_package_gets_one_row(spark, sf0001):
    for job, table in ((images.platform_manifests, "index_descriptors"), (images.package_layer_roles, "titled_layers")):
        rows = job(spark, sf0001)
        archives = spark.read.parquet(f"{sf0001}/{table}.parquet").select("archive").distinct()
        assert rows.count() == archives.count() == rows.join(archives, "archive").count()
