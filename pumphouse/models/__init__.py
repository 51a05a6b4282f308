"""Statistical models of validated prices: forecasting, imputation, segmentation and clustering."""
