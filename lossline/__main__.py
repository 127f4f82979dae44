from lossline.cli import main

main()
