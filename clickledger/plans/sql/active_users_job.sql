-- uses: decoded, minutes, watermark
SELECT * FROM minutes WHERE window_end <= (FROM final_watermark)
