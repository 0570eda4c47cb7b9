"""Jobs: each takes a Spark session and the folder of input tables and returns a DataFrame.

``facilities`` and ``schools`` place schools in census blocks, ``school_blocks`` joins both
countries into one layer, ``tiles`` plans the building tiles, ``buildings`` and
``building_layer`` match footprints to school blocks, ``downloads`` reports on the download
folder, ``blocks`` and ``layers`` describe the inputs, ``school_layers`` writes GeoPackages.
"""
